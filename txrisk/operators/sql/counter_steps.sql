-- Each distinct finite sample with its series' previous one, and the increase since then.
SELECT *,
    lag(scraped_at) OVER series AS previous_scraped_at,
    lag(sample_value) OVER series AS previous_value,
    CASE WHEN sample_value < previous_value THEN sample_value
         ELSE sample_value - previous_value END AS increase
FROM (
    SELECT DISTINCT * REPLACE (timezone('UTC', scraped_at) AS scraped_at)
    FROM $source WHERE isfinite(sample_value)
)
WINDOW series AS (PARTITION BY metric_name, broker_node, topic, partition_id ORDER BY scraped_at)
