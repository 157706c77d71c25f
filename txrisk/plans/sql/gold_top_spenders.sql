SELECT (row_number() OVER (ORDER BY total_volume_spent DESC, user_id NULLS LAST, currency))::INT
    AS spend_rank, *
FROM {{risk_report payments}}
QUALIFY spend_rank <= 5
