WITH counted AS (
    SELECT * FROM open_orders WHERE year(order_date) = 2024
    UNION ALL
    SELECT * FROM snapshot_orders
    WHERE year(order_date) != 2024 AND valid_from <= TIMESTAMP '2025-01-01'
        AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01')
)
SELECT date_id, count(order_id) AS total_orders, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    CASE year WHEN 2024 THEN TIMESTAMP '2026-01-01' ELSE TIMESTAMP '2025-01-01' END AS _gold_loaded_at
FROM calendar_days
LEFT JOIN counted ON order_date::DATE = full_date
GROUP BY ALL
