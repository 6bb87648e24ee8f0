-- Every tier spelling with rows, users and canonical tier.
SELECT subscription_tier, count(*) AS rows, count(DISTINCT user_id) AS users,
       CASE lower(regexp_replace(subscription_tier, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'))
            WHEN 'basic' THEN 'Basic' WHEN 'premium' THEN 'Premium' WHEN 'ultra' THEN 'Ultra' WHEN 'trial' THEN 'Trial' END
         AS canonical,
       coalesce(subscription_tier IN ('Basic', 'Premium', 'Ultra'), false) AS priced
FROM tier_events GROUP BY subscription_tier
