-- Both directions of every pair of users who paid from one address with at most 25 users.
WITH members AS (
    SELECT * FROM (
        SELECT DISTINCT user_id, ip_address FROM $source
        WHERE user_id IS NOT NULL AND ip_address <> ''
    ) QUALIFY count(*) OVER (PARTITION BY ip_address) <= 25
)
SELECT DISTINCT a.user_id, b.user_id AS neighbour
FROM members a JOIN members b ON a.ip_address = b.ip_address AND a.user_id <> b.user_id
