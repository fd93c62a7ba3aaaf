-- Roster rows per display name.
SELECT displayName AS name, count(*) AS player_count FROM roster GROUP BY 1
