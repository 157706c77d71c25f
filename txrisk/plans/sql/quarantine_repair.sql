WITH silver AS {{cleansed bronze_payloads}},
offenders AS (SELECT DISTINCT * EXCLUDE (rule_name) FROM {{violations silver}})
SELECT *,
    CASE WHEN upper(trim(currency, ' ')) IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY')
         THEN upper(trim(currency, ' ')) END AS repaired_currency,
    CASE WHEN transaction_id IS NULL THEN 'no_id'
         WHEN repaired_currency IS NULL THEN 'unknown_currency'
         ELSE 'readmitted' END AS outcome
FROM offenders
