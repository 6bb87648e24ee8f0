-- Exported events read back with the declared columns.
SELECT event_id, user_id, subscription_tier, transaction_date, channel FROM tier_events WHERE event_id IS NOT NULL
