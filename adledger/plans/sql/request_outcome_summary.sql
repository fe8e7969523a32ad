-- request_outcome_summary: what the query returns, in DuckDB SQL over the same tables.
WITH users AS (SELECT DISTINCT user_id FROM (
SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS user_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'event_type') AS event_type,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'product_id') AS product_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'revenue') AS revenue
FROM timeline_snapshot GROUP BY row_key
)),
a AS (SELECT r.received_at, r.user_id,
             CASE WHEN r.user_id IS NULL OR r.user_id = '' THEN 400
                  WHEN r.user_id IN (SELECT user_id FROM users) THEN 200 ELSE 404 END AS status
      FROM lookup_requests r)
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, CAST(status AS INTEGER) AS status,
       count(*) AS requests, count(DISTINCT user_id) AS distinct_users
FROM a GROUP BY ALL
