SELECT * EXCLUDE (json_payload) FROM {{parsed bronze_payloads}}
