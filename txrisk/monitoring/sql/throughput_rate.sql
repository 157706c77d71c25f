WITH members AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, scraped_at) + to_seconds(unnest([0, 15, 30, 45, 60]))
        AS evaluated_at
    FROM {{counter_steps metric_samples}}
    WHERE metric_name = 'vectorized_storage_log_written_bytes'
), windows AS (
    SELECT evaluated_at,
        sum(increase) FILTER (previous_scraped_at > evaluated_at - INTERVAL 60 SECOND) AS growth,
        arg_min(sample_value, scraped_at) AS first_value,
        count(*) - 1 AS intervals,
        epoch_us(max(scraped_at)) - epoch_us(min(scraped_at)) AS span,
        epoch_us(min(scraped_at)) - epoch_us(evaluated_at - INTERVAL 60 SECOND) AS to_start,
        epoch_us(evaluated_at) - epoch_us(max(scraped_at)) AS to_end
    FROM members
    WHERE scraped_at > evaluated_at - INTERVAL 60 SECOND AND scraped_at <= evaluated_at
    GROUP BY evaluated_at, broker_node, topic, partition_id
    HAVING count(*) >= 2
), stretched AS (
    SELECT *,
        if(to_start * intervals >= 1.1 * span, span / intervals / 2, to_start) AS full_head,
        if(growth > 0 AND first_value >= 0, least(full_head, span * first_value / growth), full_head)
            AS head,
        if(to_end * intervals >= 1.1 * span, span / intervals / 2, to_end) AS tail
    FROM windows
)
SELECT evaluated_at, count(*) AS series_count,
    sum(growth * (span + head + tail) / span / 60) AS bytes_per_second
FROM stretched
GROUP BY evaluated_at
