-- Payloads after cleansing.
WITH typed_rows AS {{parsed $source}}
SELECT * FROM {{cleansed_rows typed_rows}}
