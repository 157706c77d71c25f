WITH RECURSIVE links AS {{address_links payments}},
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM {{with_verdict payments}}
    WHERE verdict AND user_id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
