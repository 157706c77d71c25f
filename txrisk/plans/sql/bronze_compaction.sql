SELECT json_payload, count(*) AS copies FROM bronze_payloads GROUP BY json_payload
