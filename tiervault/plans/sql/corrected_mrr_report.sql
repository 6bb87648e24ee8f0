-- Users and revenue per paid tier as reported and with mended tier texts and account ids.
WITH prices(tier, price) AS (VALUES ('Basic', 9.99), ('Premium', 19.99), ('Ultra', 29.99)),
active AS (
  SELECT subscription_tier, transaction_date, regexp_replace(user_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account,
         lower(regexp_replace(subscription_tier, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS mended
  FROM user_profiles WHERE is_active AND user_id IS NOT NULL),
accounts AS (
  SELECT account, tier FROM active LEFT JOIN prices ON mended = lower(tier)
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY transaction_date DESC, price DESC NULLS LAST) = 1),
counts AS (
  SELECT tier, price, (SELECT count(*) FROM active WHERE subscription_tier = tier) AS reported,
         (SELECT count(*) FROM accounts a WHERE a.tier = p.tier) AS corrected FROM prices p)
SELECT tier AS subscription_tier, reported AS reported_users, corrected AS corrected_users,
       CAST(reported * price AS DOUBLE) AS reported_mrr, CAST(corrected * price AS DOUBLE) AS corrected_mrr,
       CAST((corrected - reported) * price AS DOUBLE) AS difference
FROM counts
