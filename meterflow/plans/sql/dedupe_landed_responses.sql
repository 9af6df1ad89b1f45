-- One row per landed reading response id with its number of copies (DuckDB dialect).
SELECT response_id, any_value(account_id) AS account_id,
       any_value(request_node_id) AS request_node_id, any_value(selector) AS selector,
       any_value(range_from) AS range_from, any_value(fetched_at) AS fetched_at,
       any_value(landed_at) AS landed_at, any_value(http_status) AS http_status,
       any_value(body) AS body, count(*) AS copies
FROM reading_responses
GROUP BY response_id
