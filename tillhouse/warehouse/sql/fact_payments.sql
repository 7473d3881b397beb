SELECT md5('ecommerce_postgres|' || payment_id) AS payment_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    'ecommerce_postgres' AS _source_system,
    payment_id AS natural_payment_id, order_id AS natural_order_id,
    strftime(payment_date, '%Y%m%d')::INT AS date_id,
    amount::DECIMAL(18, 2) AS payment_amount, trim(payment_method, ' ') AS payment_method,
    trim(status, ' ') AS payment_status, payment_date AS payment_created_at
FROM open_payments
