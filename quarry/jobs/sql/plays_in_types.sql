-- Raw plays whose play type is pass or run.
SELECT game_id, play_id, play_type, posteam, "desc"
FROM plays_raw
WHERE play_type IN ('pass', 'run')
