SELECT * FROM {{risk_report payments}}
