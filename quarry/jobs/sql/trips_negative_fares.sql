-- Yellow trips whose fare is below zero.
SELECT * FROM yellow_trips WHERE fare_amount < 0
