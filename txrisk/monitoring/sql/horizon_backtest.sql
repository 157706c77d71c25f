WITH records AS {{decoded broker_records}},
parsed AS {{parsed records}},
times AS (
    SELECT topic, epoch_us(record_ts) AS arrived, epoch_us(event_time) AS dated,
        dated > arrived + 600_000_000 AS is_postdated
    FROM {{timed parsed}}
),
compared AS (
    SELECT *, max(dated) FILTER (NOT is_postdated) OVER (
        PARTITION BY topic ORDER BY arrived
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - dated AS behind
    FROM times
)
SELECT topic, horizon_seconds, count(*) AS records,
    count(*) FILTER (is_postdated) AS postdated_records,
    count(*) FILTER (NOT is_postdated AND behind > horizon_seconds * 1_000_000) AS late_records,
    (postdated_records + late_records) / count(*) AS ignored_share
FROM (
    SELECT *, unnest([1, 60, 600, 3600, 21600, 86400, 604800])::BIGINT AS horizon_seconds
    FROM compared
)
GROUP BY topic, horizon_seconds
