-- The decoded records of the live topic.
SELECT * FROM {{decoded $source}} WHERE topic = 'live_transactions'
