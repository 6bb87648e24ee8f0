-- The earliest delivery of each event id.
SELECT * FROM tier_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, source_file NULLS FIRST, user_id NULLS FIRST,
                           subscription_tier NULLS FIRST, transaction_date NULLS FIRST, channel NULLS FIRST,
                           rescued_data NULLS FIRST) = 1
