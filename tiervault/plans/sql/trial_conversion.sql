-- Per month of first trial: users, those who took a paid tier later, and their mean wait.
WITH trials AS (
  SELECT user_id, min(transaction_date) AS trial FROM user_profiles
  WHERE user_id IS NOT NULL AND subscription_tier = 'Trial' GROUP BY user_id),
users AS (
  SELECT trial, (SELECT min(transaction_date) FROM user_profiles p WHERE p.user_id = t.user_id
                 AND subscription_tier IN ('Basic', 'Premium', 'Ultra') AND transaction_date > trial) AS converted
  FROM trials t)
SELECT CAST(date_trunc('month', trial) AS DATE) AS trial_month, count(*) AS trial_users, count(converted) AS converted_users,
       count(converted) / count(*) AS share, avg(converted - trial) AS avg_days
FROM users GROUP BY 1
