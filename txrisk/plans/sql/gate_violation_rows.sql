WITH silver AS {{cleansed bronze_payloads}}
SELECT * FROM {{violations silver}}
