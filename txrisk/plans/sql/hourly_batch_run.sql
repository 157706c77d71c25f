WITH silver AS {{cleansed bronze_payloads}},
gate AS (
    SELECT count(*) AS cleansed, coalesce(sum(broken_rules), 0)::BIGINT AS violations
    FROM {{judged silver}}
)
SELECT 'cleanse' AS stage, 'succeeded' AS status, (SELECT count(*) FROM bronze_payloads) AS rows_read,
    cleansed AS rows_written, 0::BIGINT AS violations
FROM gate
UNION ALL
SELECT 'gate', if(violations = 0, 'succeeded', 'failed'), cleansed, 0, violations FROM gate
UNION ALL
SELECT 'report', 'succeeded', cleansed, (SELECT count(*) FROM {{risk_report silver}}), 0
FROM gate WHERE violations = 0
UNION ALL
SELECT 'report', 'skipped', 0, 0, 0 FROM gate WHERE violations > 0
