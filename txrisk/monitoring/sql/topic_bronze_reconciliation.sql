WITH landed AS (SELECT json_payload, count(*) AS copies FROM bronze_payloads GROUP BY json_payload),
matched AS (
    SELECT *, coalesce(copies, 0) < row_number() OVER (
        PARTITION BY json_payload ORDER BY record_ts, partition_id, record_offset) AS is_missing
    FROM {{live broker_records}} LEFT JOIN landed USING (json_payload)
    WHERE value IS NOT NULL
)
SELECT partition_id, date_trunc('hour', timezone('UTC', record_ts)) AS hour_start,
    count(*) AS records,
    count(*) FILTER (NOT is_missing) AS landed_records,
    count(*) FILTER (is_missing) AS missing_records,
    min(record_offset) FILTER (is_missing) AS first_missing_offset
FROM matched
GROUP BY partition_id, hour_start
