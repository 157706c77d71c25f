WITH records AS {{live broker_records}},
early_records AS (SELECT * FROM records WHERE record_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'),
earlier AS {{cleansed early_records}},
later AS {{cleansed records}}
SELECT CASE WHEN earlier.amount IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
    changed.*, earlier.amount AS old_amount
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) changed
LEFT JOIN earlier ON changed.transaction_id IS NOT DISTINCT FROM earlier.transaction_id
UNION ALL
SELECT 'deleted', *, amount
FROM earlier ANTI JOIN later ON earlier.transaction_id IS NOT DISTINCT FROM later.transaction_id
