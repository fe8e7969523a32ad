-- dedup_history: what the query returns, in DuckDB SQL over the same tables.
SELECT user_id, event_type, product_id, event_timestamp, revenue, count(*) AS copies
FROM event_history GROUP BY ALL
