-- Repeated (game_id, play_id) pairs of the play fact.
WITH typed AS (
    SELECT * FROM (
    SELECT CASE WHEN regexp_full_match("play_id", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("play_id") AS BIGINT) END AS "play_id",
           CASE WHEN regexp_full_match("game_id", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("game_id") AS BIGINT) END AS "game_id",
           "home_team",
           "away_team",
           "season_type",
           CASE WHEN regexp_full_match("week", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("week") AS BIGINT) END AS "week",
           "posteam",
           "posteam_type",
           "defteam",
           "side_of_field",
           CASE WHEN regexp_full_match("yardline_100", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("yardline_100") AS BIGINT) END AS "yardline_100",
           CAST(try_strptime("game_date", '%Y-%m-%d') AS DATE) AS "game_date",
           CASE WHEN regexp_full_match("game_seconds_remaining", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("game_seconds_remaining") AS BIGINT) END AS "game_seconds_remaining",
           CASE WHEN regexp_full_match("qtr", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("qtr") AS BIGINT) END AS "qtr",
           CASE WHEN regexp_full_match("down", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("down") AS BIGINT) END AS "down",
           CASE WHEN regexp_full_match("goal_to_go", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("goal_to_go") AS BIGINT) END AS "goal_to_go",
           CASE WHEN regexp_full_match("ydstogo", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("ydstogo") AS BIGINT) END AS "ydstogo",
           "desc",
           "play_type",
           CASE WHEN regexp_full_match("yards_gained", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("yards_gained") AS BIGINT) END AS "yards_gained",
           CASE WHEN regexp_full_match("pass_attempt", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("pass_attempt") AS BIGINT) END AS "pass_attempt",
           CASE WHEN regexp_full_match("rush_attempt", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("rush_attempt") AS BIGINT) END AS "rush_attempt",
           CASE WHEN regexp_full_match("complete_pass", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("complete_pass") AS BIGINT) END AS "complete_pass",
           CASE WHEN regexp_full_match("incomplete_pass", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("incomplete_pass") AS BIGINT) END AS "incomplete_pass",
           CASE WHEN regexp_full_match("interception", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("interception") AS BIGINT) END AS "interception",
           CASE WHEN regexp_full_match("fumble_lost", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("fumble_lost") AS BIGINT) END AS "fumble_lost",
           CASE WHEN regexp_full_match("touchdown", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("touchdown") AS BIGINT) END AS "touchdown",
           CASE WHEN regexp_full_match("pass_touchdown", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("pass_touchdown") AS BIGINT) END AS "pass_touchdown",
           CASE WHEN regexp_full_match("rush_touchdown", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("rush_touchdown") AS BIGINT) END AS "rush_touchdown",
           CASE WHEN regexp_full_match("total_home_score", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("total_home_score") AS BIGINT) END AS "total_home_score",
           CASE WHEN regexp_full_match("total_away_score", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("total_away_score") AS BIGINT) END AS "total_away_score",
           TRY_CAST("epa" AS DOUBLE) AS "epa",
           TRY_CAST("wpa" AS DOUBLE) AS "wpa",
           TRY_CAST("wp" AS DOUBLE) AS "wp",
           "passer_player_id",
           "passer_player_name",
           "rusher_player_id",
           "rusher_player_name",
           "receiver_player_id",
           "receiver_player_name",
           CASE WHEN regexp_full_match("season", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim("season") AS BIGINT) END AS "season",
           TRY_CAST("qb_epa" AS DOUBLE) AS "qb_epa"
    FROM plays_raw) WHERE game_date IS NOT NULL
),
stg AS (
    SELECT game_id, play_id, game_date, season, week, season_type,
           upper(home_team) AS home_team, upper(away_team) AS away_team,
           upper(posteam) AS possession_team, upper(defteam) AS defensive_team,
           posteam_type AS possession_team_type, qtr AS quarter, down, ydstogo AS yards_to_go,
           yardline_100, goal_to_go, play_type, "desc" AS play_description, yards_gained, epa, wpa,
           wp AS win_probability, pass_attempt, rush_attempt, complete_pass, incomplete_pass,
           interception, fumble_lost, touchdown, pass_touchdown, rush_touchdown,
           total_home_score, total_away_score,
           nullif(passer_player_id, '') AS passer_gsis_id, passer_player_name,
           nullif(rusher_player_id, '') AS rusher_gsis_id, rusher_player_name,
           nullif(receiver_player_id, '') AS receiver_gsis_id, receiver_player_name
    FROM typed
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL
),
teams AS (
    SELECT CAST(season AS BIGINT) AS season, CAST(teamId AS BIGINT) AS team_id,
           upper(trim(abbr)) AS team_abbr, trim(cityState) AS city_state, trim(fullName) AS team_name,
           trim(nick) AS nickname, trim(conferenceAbbr) AS conference, trim(divisionAbbr) AS division
    FROM team_seasons
),
fact AS (
    SELECT md5(concat_ws('-', coalesce(CAST(s.game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.play_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS play_key, s.*,
           o.team_id AS offense_team_id, o.team_name AS offense_team_name,
           o.conference AS offense_conference, o.division AS offense_division,
           d.team_id AS defense_team_id, d.team_name AS defense_team_name,
           d.conference AS defense_conference, d.division AS defense_division,
           (coalesce(s.pass_attempt, 0) = 1 OR coalesce(s.rush_attempt, 0) = 1) AS is_scrimmage_play,
           coalesce(s.interception, 0) + coalesce(s.fumble_lost, 0) AS turnovers
    FROM stg s
    LEFT JOIN teams o ON s.season = o.season AND s.possession_team = o.team_abbr
    LEFT JOIN teams d ON s.season = d.season AND s.defensive_team = d.team_abbr
)
SELECT game_id, play_id, count(*) AS row_count
FROM fact GROUP BY 1, 2 HAVING count(*) > 1
