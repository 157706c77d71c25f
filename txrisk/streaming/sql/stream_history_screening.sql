WITH records AS {{live broker_records}},
screened AS (
    SELECT partition_id, record_offset, transaction_id, user_id,
        NOT EXISTS (FROM payments p WHERE p.user_id = r.user_id) AS unknown_user,
        ip_address IS NOT NULL AND NOT EXISTS (
            FROM payments p WHERE p.user_id = r.user_id AND p.ip_address = r.ip_address
        ) AS new_address,
        coalesce(amount > (
            SELECT max(p.amount) FROM payments p
            WHERE p.user_id = r.user_id AND p.currency = r.currency AND isfinite(p.amount)
        ), false) AS above_max
    FROM {{parsed records}} r
    WHERE user_id IS NOT NULL AND currency IS NOT NULL AND isfinite(amount) AND amount > 0
)
SELECT * FROM screened WHERE unknown_user OR new_address OR above_max
