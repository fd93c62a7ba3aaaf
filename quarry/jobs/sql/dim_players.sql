-- Player dimension with a hashed season-player-team key.
WITH players AS (
    SELECT CAST(nflId AS BIGINT) AS nfl_id, CAST(season AS BIGINT) AS season,
           CAST(teamId AS BIGINT) AS team_id, nullif(trim(gsisId), '') AS gsis_id,
           trim(displayName) AS player_name, trim(firstName) AS first_name,
           trim(lastName) AS last_name, trim(status) AS player_status,
           trim(positionGroup) AS position_group, trim(position) AS position,
           trim(collegeName) AS college_name, CAST(weight AS DOUBLE) AS weight,
           CAST(birthDate AS DATE) AS birth_date, CAST(jerseyNumber AS BIGINT) AS jersey_number
    FROM roster
),
dim_players AS (
    SELECT md5(concat_ws('-', coalesce(CAST(season AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(nfl_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_season_team_key, * FROM players
)
SELECT * FROM dim_players
