SELECT metric_name, broker_node, topic, partition_id, scraped_at, previous_scraped_at,
    sample_value < previous_value AS is_reset,
    scraped_at > previous_scraped_at + INTERVAL 60 SECOND AS is_gap
FROM {{counter_steps metric_samples}}
WHERE is_reset OR is_gap
