WITH records AS {{live broker_records}}
SELECT * FROM {{cleansed records}}
