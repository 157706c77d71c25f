WITH typed AS {{parsed bronze_payloads}}
SELECT regexp_replace(timestamp, '[0-9]', '9', 'g') AS layout, count(*) AS total_rows,
    count(*) - count(event_time) AS unreadable_rows,
    min(timestamp) FILTER (event_time IS NULL) AS example,
    min(event_time) AS earliest, max(event_time) AS latest
FROM {{with_event_time typed}}
GROUP BY layout
