-- Change in month-end revenue against the month's new, expansion, contraction and churned revenue.
WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL),
churned AS (
  SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, * FROM k r
  WHERE end_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM k s WHERE s.user_id = r.user_id AND s.transaction_date = r.end_date AND s.rid <> r.rid)),
lost AS (SELECT month, sum(CASE subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END) AS amt FROM churned GROUP BY month),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM k),
closing AS (
  SELECT m.month, coalesce(sum(CASE k.subscription_tier WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99 WHEN 'Ultra' THEN 29.99 ELSE 0.00 END), 0) AS amt
  FROM months m LEFT JOIN k ON k.transaction_date <= last_day(m.month) AND (k.end_date IS NULL OR k.end_date > last_day(m.month))
  GROUP BY m.month),
movements AS (WITH k AS (SELECT row_number() OVER () AS rid, * FROM user_profiles WHERE user_id IS NOT NULL),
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
FROM new FULL OUTER JOIN mv ON new.month = mv.month),
bridge AS (
  SELECT c.month, coalesce(lag(c.amt) OVER (ORDER BY c.month), 0) AS opening, c.amt AS closing, coalesce(v.new_mrr, 0) AS new_mrr,
         coalesce(v.expansion_mrr, 0) AS expansion_mrr, coalesce(v.contraction_mrr, 0) AS contraction_mrr, coalesce(l.amt, 0) AS churn
  FROM closing c LEFT JOIN movements v ON v.month = c.month LEFT JOIN lost l ON l.month = c.month)
SELECT month, CAST(opening AS DOUBLE) AS opening_mrr, CAST(closing AS DOUBLE) AS closing_mrr, new_mrr, expansion_mrr, contraction_mrr,
       CAST(churn AS DOUBLE) AS churn_mrr,
       round((closing - opening) - (new_mrr + expansion_mrr - contraction_mrr - churn), 2) + 0.0 AS difference
FROM bridge
