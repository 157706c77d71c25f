SELECT * FROM {{violations gateway_events}}
