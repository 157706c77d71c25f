SELECT json_payload FROM {{live broker_records}}
