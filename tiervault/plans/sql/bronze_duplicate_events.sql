-- Event ids delivered more than once and whether their copies agree.
SELECT event_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (user_id, subscription_tier, transaction_date, channel)) = 1 AS identical
FROM tier_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
