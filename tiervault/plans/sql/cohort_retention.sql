-- Share of each first-spell month's users who hold a paid tier N months later.
WITH k AS (SELECT * FROM user_profiles WHERE user_id IS NOT NULL),
users AS (SELECT user_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month FROM k GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM k),
held AS (
  SELECT u.cohort_month, m.month, count(DISTINCT k.user_id) AS retained_users
  FROM months m JOIN k ON k.transaction_date <= last_day(m.month) AND (k.end_date IS NULL OR k.end_date > last_day(m.month))
  JOIN users u ON u.user_id = k.user_id
  WHERE k.subscription_tier IN ('Basic', 'Premium', 'Ultra') GROUP BY u.cohort_month, m.month)
SELECT s.cohort_month, CAST(datediff('month', s.cohort_month, m.month) AS INTEGER) AS months_later, s.cohort_users,
       coalesce(h.retained_users, 0) AS retained_users, coalesce(h.retained_users, 0) / s.cohort_users AS share
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN held h ON h.cohort_month = s.cohort_month AND h.month = m.month
