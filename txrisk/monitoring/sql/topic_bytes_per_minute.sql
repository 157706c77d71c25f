SELECT topic, date_trunc('minute', scraped_at) AS minute_start,
    count(DISTINCT (broker_node, partition_id)) AS series_count,
    sum(coalesce(increase, 0)) AS bytes_written,
    bytes_written / 60 AS bytes_per_second
FROM {{counter_steps metric_samples}}
WHERE metric_name = 'vectorized_storage_log_written_bytes'
GROUP BY topic, minute_start
