WITH events AS {{cleansed_rows gateway_events}}
SELECT *, 2 AS run_number FROM {{risk_report events}} WHERE {{passes_gate events}}
UNION ALL
SELECT *, 1 FROM {{risk_report payments}}
WHERE {{passes_gate payments}} AND NOT {{passes_gate events}}
