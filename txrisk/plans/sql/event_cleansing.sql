SELECT * FROM {{cleansed_rows gateway_events}}
