-- Regular-season record per team from the final scores of its games.
WITH plays AS (
    SELECT TRY_CAST(season AS BIGINT) AS season, TRY_CAST(game_id AS BIGINT) AS game_id, upper(home_team) AS home_team,
           upper(away_team) AS away_team, TRY_CAST(total_home_score AS BIGINT) AS home, TRY_CAST(total_away_score AS BIGINT) AS away
    FROM plays_raw
    WHERE season_type = 'REG' AND try_strptime(game_date, '%Y-%m-%d') IS NOT NULL AND TRY_CAST(play_id AS BIGINT) IS NOT NULL
), games AS (
    SELECT season, game_id, home_team, away_team, max(home) AS home, max(away) AS away FROM plays
    WHERE season IS NOT NULL AND game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    GROUP BY ALL HAVING home IS NOT NULL AND away IS NOT NULL
), sides AS (
    SELECT season, home_team AS team, home AS own, away AS other FROM games
    UNION ALL SELECT season, away_team, away, home FROM games
), records AS (
    SELECT season, team, count(*) AS games, count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
           count(*) FILTER (own = other) AS ties, sum(own) AS points_for, sum(other) AS points_against,
           (wins + ties / 2) / games AS win_rate
    FROM sides GROUP BY season, team
), teams AS (
    SELECT season, upper(trim(abbr)) AS team, first(trim(fullName) ORDER BY teamId) AS team_name,
           first(trim(divisionAbbr) ORDER BY teamId) AS division
    FROM team_seasons GROUP BY ALL
)
SELECT r.season, r.team, team_name, division, games, wins, losses, ties, CAST(points_for AS BIGINT) AS points_for,
       CAST(points_against AS BIGINT) AS points_against, win_rate,
       CASE WHEN division IS NOT NULL THEN rank() OVER (PARTITION BY r.season, division ORDER BY win_rate DESC) END AS division_rank
FROM records r LEFT JOIN teams t ON t.season = r.season AND t.team = r.team
