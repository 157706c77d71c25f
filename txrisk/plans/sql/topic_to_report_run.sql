WITH records AS {{live broker_records}},
silver AS {{cleansed records}}
SELECT * FROM {{risk_report silver}} WHERE {{passes_gate silver}}
