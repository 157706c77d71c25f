WITH batch AS (SELECT * FROM {{cleansed bronze_payloads}} WHERE transaction_id IS NOT NULL),
changed AS (SELECT * FROM batch EXCEPT SELECT * FROM payments)
SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM payments) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM payments ANTI JOIN changed USING (transaction_id)
