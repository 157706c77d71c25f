-- Each linked user with the lowest user that chains of links lead to, and their number.
WITH RECURSIVE links AS {{address_links $source}},
reachable(user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (user_id) WHERE origin < neighbour
)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reachable
GROUP BY user_id
