SELECT order_id, product_id, quantity, unit_price::DECIMAL(18, 2) AS unit_price, subtotal::DECIMAL(18, 2) AS subtotal,
    'ecommerce_postgres' AS _source_system,
    CASE WHEN extracted_at <= TIMESTAMP '2025-01-01' THEN TIMESTAMP '2025-01-01'
        WHEN extracted_at <= TIMESTAMP '2025-07-01' THEN TIMESTAMP '2025-07-01'
        ELSE TIMESTAMP '2026-01-01' END AS _bronze_loaded_at,
    _bronze_loaded_at::DATE AS _bronze_load_date
FROM shop_order_items
