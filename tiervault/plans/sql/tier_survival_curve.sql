-- Product-limit estimate: every length at which a spell ended against all spells of the tier.
WITH spells AS (
  SELECT subscription_tier, transaction_date, end_date FROM user_profiles
  WHERE user_id IS NOT NULL AND (end_date IS NULL OR end_date >= transaction_date)),
lengths AS (
  SELECT subscription_tier, end_date IS NOT NULL AS ended,
         coalesce(end_date, (SELECT greatest(max(transaction_date), max(end_date)) FROM spells)) - transaction_date AS days
  FROM spells),
steps AS (
  SELECT e.subscription_tier, e.days, count(*) AS at_risk, count(*) FILTER (l.ended AND l.days = e.days) AS ended
  FROM (SELECT DISTINCT subscription_tier, days FROM lengths WHERE ended) e
  JOIN lengths l ON l.subscription_tier IS NOT DISTINCT FROM e.subscription_tier AND l.days >= e.days
  GROUP BY ALL)
SELECT s.subscription_tier, s.days, s.at_risk, s.ended, product(1 - b.ended / b.at_risk) AS survival
FROM steps s JOIN steps b ON b.subscription_tier IS NOT DISTINCT FROM s.subscription_tier AND b.days <= s.days
GROUP BY ALL
