WITH polls AS (
    SELECT *, lead(extracted_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY order_id ORDER BY extracted_at) AS next_at
    FROM shop_orders
)
SELECT midnight::DATE AS as_of_date, trim(status, ' ') AS order_status, count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) days(midnight)
JOIN polls ON extracted_at <= midnight AND midnight < next_at
GROUP BY ALL
