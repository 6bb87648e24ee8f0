-- Row counts per readable layer.
SELECT 'bronze' AS layer, 'SUCCESS' AS status, 'rows' AS metric, count(*) AS value FROM tier_events
UNION ALL SELECT 'silver', 'SUCCESS', 'total', count(*) FROM user_profiles
UNION ALL SELECT 'silver', 'SUCCESS', 'active', count(*) FILTER (WHERE is_active) FROM user_profiles
UNION ALL SELECT 'silver', 'SUCCESS', 'expired', count(*) FILTER (WHERE NOT is_active) FROM user_profiles
UNION ALL SELECT 'gold', 'SUCCESS', 'tiers', count(*) FROM mrr_reporting
