WITH first_run AS (
    SELECT *, TIMESTAMP '2025-07-01' AS loaded_at FROM shop_order_items WHERE extracted_at <= TIMESTAMP '2025-07-01'
), second_run AS (
    SELECT *, TIMESTAMP '2026-01-01' AS loaded_at FROM shop_order_items
    WHERE updated_at > coalesce((SELECT max(loaded_at) FROM first_run), TIMESTAMP '2000-01-01')
)
SELECT order_id, product_id, quantity, unit_price::DECIMAL(18, 2) AS unit_price, subtotal::DECIMAL(18, 2) AS subtotal,
    'ecommerce_postgres' AS _source_system, loaded_at AS _bronze_loaded_at, loaded_at::DATE AS _bronze_load_date
FROM (SELECT * FROM first_run ANTI JOIN second_run USING (order_id, product_id) UNION ALL SELECT * FROM second_run)
