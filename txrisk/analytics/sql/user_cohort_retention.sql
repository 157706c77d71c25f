WITH used AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week
    FROM {{timed payments}} WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM used GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM used JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
