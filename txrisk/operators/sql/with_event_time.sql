-- Adds event_time in UTC, null where the timestamp text names no instant.
SELECT *, CASE
    WHEN regexp_full_match(
        timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
    THEN make_timestamp(epoch_us(TRY_CAST(timestamp AS TIMESTAMPTZ))) END AS event_time
FROM $source
