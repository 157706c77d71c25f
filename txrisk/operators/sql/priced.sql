-- The rows with a finite amount, with their event time and their value in dollars at that time.
SELECT *, amount * if(currency = 'USD', 1, (
    SELECT last(usd_per_unit ORDER BY valid_from, usd_per_unit) FROM fx_rates q
    WHERE q.currency = p.currency AND timezone('UTC', valid_from) <= p.event_time
      AND isfinite(usd_per_unit) AND usd_per_unit > 0
)) AS usd
FROM {{with_event_time $source}} p WHERE isfinite(amount)
