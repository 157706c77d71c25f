WITH clients AS (
    SELECT user_id, trim(split_part(ip_address, ',', 1), ' ') AS address,
        string_split(address, '.') AS parts
    FROM payments
), ipv4 AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY address) AS address_users
    FROM clients
    WHERE len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts)
)
SELECT array_to_string(parts[1:3], '.') || '.0/24' AS subnet, count(*) AS transaction_count,
    count(DISTINCT address) AS unique_addresses, count(DISTINCT user_id) AS unique_users,
    max(address_users) AS max_users_per_address
FROM ipv4
GROUP BY subnet
