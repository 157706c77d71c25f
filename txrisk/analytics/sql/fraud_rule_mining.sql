WITH judged AS {{with_verdict payments}}, described AS (
    SELECT merchant_id, ip_address, currency, hour(event_time)::INT AS utc_hour, verdict,
        list_max(list_filter([0, 10, 100, 1000, 10000], lambda b: isfinite(amount) AND b <= amount))
            AS amount_band
    FROM {{with_event_time judged}}
), counted AS (
    SELECT merchant_id, ip_address, currency, utc_hour, amount_band,
        count(*) AS matched_payments, count(verdict) AS reviewed_count,
        count(*) FILTER (verdict) AS fraud_count,
        5 - bit_count(grouping(merchant_id, ip_address, currency, utc_hour, amount_band)) AS fixed
    FROM described
    GROUP BY CUBE (merchant_id, ip_address, currency, utc_hour, amount_band)
), rules AS (
    SELECT * FROM counted
    WHERE fraud_count >= 5 AND 2 * fraud_count >= reviewed_count AND fixed > 0 AND fixed = list_count(
        [merchant_id, ip_address, currency, utc_hour::VARCHAR, amount_band::VARCHAR])
)
SELECT * EXCLUDE (fixed) FROM rules whole
WHERE NOT EXISTS (
    SELECT 1 FROM rules part
    WHERE part.fixed < whole.fixed
      AND (part.merchant_id IS NULL OR part.merchant_id = whole.merchant_id)
      AND (part.ip_address IS NULL OR part.ip_address = whole.ip_address)
      AND (part.currency IS NULL OR part.currency = whole.currency)
      AND (part.utc_hour IS NULL OR part.utc_hour = whole.utc_hour)
      AND (part.amount_band IS NULL OR part.amount_band = whole.amount_band))
