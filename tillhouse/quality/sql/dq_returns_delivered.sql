SELECT md5('ecommerce_postgres|' || return_id) AS return_sk, md5('ecommerce_postgres|' || order_id) AS order_sk,
    trim(o.status, ' ') AS order_status
FROM open_returns
JOIN open_orders o USING (order_id)
WHERE trim(o.status, ' ') != 'DELIVERED'
