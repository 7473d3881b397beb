SELECT md5('ecommerce_postgres|' || scd_id) AS event_sk,
    md5('ecommerce_postgres|' || payment_id) AS payment_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    'ecommerce_postgres' AS _source_system,
    payment_id AS natural_payment_id, amount::DECIMAL(18, 2) AS payment_amount,
    trim(payment_method, ' ') AS payment_method, trim(status, ' ') AS payment_status,
    valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
    (valid_to IS NULL)::INT AS is_current_status
FROM snapshot_payments
