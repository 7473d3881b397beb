SELECT payment_id, order_id, payment_method, amount::DECIMAL(18, 2) AS payment_amount,
    payment_date AS payment_created_at, status AS payment_status,
    scd_id, valid_from, valid_to,
    'ecommerce_postgres' AS _source_system,
    CASE WHEN coalesce(valid_to, valid_from) > TIMESTAMP '2025-07-01' THEN TIMESTAMP '2026-01-01'
        ELSE TIMESTAMP '2025-07-01' END AS _bronze_loaded_at,
    _bronze_loaded_at::DATE AS _bronze_load_date
FROM snapshot_payments
