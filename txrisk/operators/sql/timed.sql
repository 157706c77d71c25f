-- The rows that have an event time.
SELECT * FROM {{with_event_time $source}} WHERE event_time IS NOT NULL
