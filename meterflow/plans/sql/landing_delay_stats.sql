-- Daily landing delay of distinct reading responses (DuckDB dialect).
WITH r AS (
    SELECT DISTINCT response_id, landed_at,
           epoch_us(landed_at) - epoch_us(fetched_at) AS us
    FROM reading_responses
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
       count(*) AS n,
       CAST(sum(us) AS DOUBLE) / count(*) / 1e6 AS mean_delay_s,
       CAST(max(us) AS DOUBLE) / 1e6 AS max_delay_s,
       count(*) FILTER (WHERE us > 3600000000) AS n_late
FROM r
GROUP BY 1
