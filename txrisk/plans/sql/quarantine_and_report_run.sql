WITH silver AS {{cleansed bronze_payloads}},
sound AS (SELECT * FROM {{judged silver}} WHERE broken_rules = 0)
SELECT * FROM {{risk_report sound}}
