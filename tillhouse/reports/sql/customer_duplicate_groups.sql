-- Each id spreads along the links for as long as it meets larger ones, so the smallest reaches its whole group.
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT customer_id, 'email' AS kind, trim(email, ' ') AS value FROM current_customers
        UNION ALL
        SELECT customer_id, 'phone', trim(phone, ' ') FROM current_customers
    )
    WHERE value NOT IN ('', 'Unknown')
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (
        PARTITION BY kind,
        CASE kind WHEN 'email' THEN translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ELSE value END
    ) AS b
    FROM contacts
), reached AS (
    SELECT customer_id, customer_id AS origin FROM current_customers
    UNION
    SELECT b, origin
    FROM reached
    JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = customer_id
    WHERE b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
