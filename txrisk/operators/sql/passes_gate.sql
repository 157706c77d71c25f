-- One value: whether the rows pass the gate.
SELECT coalesce(sum(broken_rules), 0) = 0 FROM {{judged $source}}
