SELECT md5('ecommerce_postgres|' || scd_id) AS event_sk,
    md5('ecommerce_postgres|' || return_id) AS return_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    md5('ecommerce_postgres|' || customer_id) AS customer_sk,
    'ecommerce_postgres' AS _source_system,
    return_id AS natural_return_id, order_id AS natural_order_id,
    trim(reason, ' ') AS return_reason, trim(status, ' ') AS return_status,
    valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
    (valid_to IS NULL)::INT AS is_current_status
FROM snapshot_returns
