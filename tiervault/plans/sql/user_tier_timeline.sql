-- Each user's spells numbered in time order.
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY transaction_date, end_date NULLS LAST,
                               subscription_tier NULLS FIRST, is_active) AS INTEGER) AS spell_no,
       subscription_tier, transaction_date AS valid_from, end_date AS valid_to,
       CAST(end_date - transaction_date AS INTEGER) AS days, is_active
FROM user_profiles WHERE user_id IS NOT NULL
