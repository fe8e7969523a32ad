-- duplicate_deliveries: what the query returns, in DuckDB SQL over the same tables.
SELECT message_id, min(publish_time) AS publish_time, count(*) AS deliveries
FROM ad_messages GROUP BY message_id HAVING count(*) > 1
