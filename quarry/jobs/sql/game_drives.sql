-- Drives as islands: a play's place in its game less its place among plays of the same side is constant within one.
WITH plays AS (
    SELECT TRY_CAST(game_id AS BIGINT) AS game_id, TRY_CAST(play_id AS BIGINT) AS play_id, min(upper(posteam)) AS team,
           min(TRY_CAST(qtr AS BIGINT)) AS quarter, min(TRY_CAST(yards_gained AS BIGINT)) AS yards,
           min(TRY_CAST(touchdown AS BIGINT)) AS touchdowns, min(TRY_CAST(interception AS BIGINT)) AS interceptions,
           min(TRY_CAST(fumble_lost AS BIGINT)) AS fumbles
    FROM plays_raw
    WHERE try_strptime(game_date, '%Y-%m-%d') IS NOT NULL AND TRY_CAST(game_id AS BIGINT) IS NOT NULL
          AND TRY_CAST(play_id AS BIGINT) IS NOT NULL
    GROUP BY ALL HAVING team <> ''
), sided AS (
    SELECT *, CASE WHEN quarter <= 2 THEN 1 WHEN quarter <= 4 THEN 2 ELSE quarter END AS half FROM plays
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_id)
              - row_number() OVER (PARTITION BY game_id, team, half ORDER BY play_id) AS island
    FROM sided
), drives AS (
    SELECT game_id, team, min(play_id) AS first_play_id, max(play_id) AS last_play_id, count(*) AS plays,
           CAST(coalesce(sum(yards), 0) AS BIGINT) AS yards, CAST(coalesce(sum(touchdowns), 0) AS BIGINT) AS touchdowns,
           CAST(coalesce(sum(interceptions), 0) + coalesce(sum(fumbles), 0) AS BIGINT) AS turnovers
    FROM placed GROUP BY game_id, team, half, island
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY first_play_id) AS drive_number, * EXCLUDE game_id FROM drives
