-- Team dimension with a hashed season-team key.
WITH teams AS (
    SELECT CAST(season AS BIGINT) AS season, CAST(teamId AS BIGINT) AS team_id,
           upper(trim(abbr)) AS team_abbr, trim(cityState) AS city_state, trim(fullName) AS team_name,
           trim(nick) AS nickname, trim(conferenceAbbr) AS conference, trim(divisionAbbr) AS division
    FROM team_seasons
)
SELECT md5(concat_ws('-', coalesce(CAST(season AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS team_season_key, * FROM teams
