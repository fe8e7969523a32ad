-- weekly_retention: what the query returns, in DuckDB SQL over the same tables.
WITH seen AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week
  FROM event_history WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM seen GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS share
FROM seen JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
