SELECT md5('ecommerce_postgres|' || scd_id) AS event_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    md5('ecommerce_postgres|' || customer_id) AS customer_sk,
    'ecommerce_postgres' AS _source_system,
    order_id AS natural_order_id, trim(status, ' ') AS order_status, total_amount::DECIMAL(18, 2) AS total_amount,
    valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
    (valid_to IS NULL)::INT AS is_current_status
FROM snapshot_orders
