SELECT md5('ecommerce_postgres|' || return_id) AS return_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    md5('ecommerce_postgres|' || customer_id) AS customer_sk,
    'ecommerce_postgres' AS _source_system,
    return_id AS natural_return_id, order_id AS natural_order_id,
    strftime(return_date, '%Y%m%d')::INT AS date_id,
    trim(reason, ' ') AS return_reason, trim(status, ' ') AS return_status, return_date
FROM open_returns
