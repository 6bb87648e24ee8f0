-- The clustered copy holds exactly the raw rows.
SELECT * FROM tier_events
