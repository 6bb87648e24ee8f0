-- New, expansion and contraction revenue per month.
WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL),
moves AS (
  SELECT CAST(date_trunc('month', r.end_date) AS DATE) AS change_month,
         r.subscription_tier AS from_tier, s.subscription_tier AS to_tier
  FROM k r JOIN k s ON r.user_id = s.user_id AND s.transaction_date = r.end_date AND r.rid <> s.rid
  WHERE r.end_date IS NOT NULL),
firsts AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, subscription_tier FROM k
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date, subscription_tier DESC NULLS LAST) = 1),
new AS (SELECT month, sum(CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END) AS amt FROM firsts GROUP BY month),
mv AS (
  SELECT change_month AS month,
         sum(greatest(CASE to_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END - CASE from_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 0)) AS exp_amt,
         sum(greatest(CASE from_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END - CASE to_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END, 0)) AS con_amt
  FROM moves GROUP BY change_month)
SELECT coalesce(new.month, mv.month) AS month,
       CAST(round(coalesce(new.amt, 0), 2) AS DOUBLE) AS new_mrr,
       CAST(round(coalesce(mv.exp_amt, 0), 2) AS DOUBLE) AS expansion_mrr,
       CAST(round(coalesce(mv.con_amt, 0), 2) AS DOUBLE) AS contraction_mrr
FROM new FULL OUTER JOIN mv ON new.month = mv.month
