SELECT order_id, customer_id, order_date AS order_created_at, status AS order_status,
    total_amount::DECIMAL(18, 2) AS total_amount,
    scd_id, valid_from, valid_to,
    'ecommerce_postgres' AS _source_system,
    CASE WHEN coalesce(valid_to, valid_from) > TIMESTAMP '2025-07-01' THEN TIMESTAMP '2026-01-01'
        ELSE TIMESTAMP '2025-07-01' END AS _bronze_loaded_at,
    _bronze_loaded_at::DATE AS _bronze_load_date
FROM snapshot_orders
