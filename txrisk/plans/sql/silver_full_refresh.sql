SELECT * FROM {{cleansed bronze_payloads}}
