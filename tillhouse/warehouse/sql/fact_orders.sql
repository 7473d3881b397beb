SELECT md5('ecommerce_postgres|' || order_id) AS order_sk, 'ecommerce_postgres' AS _source_system,
    order_id AS natural_order_id, md5('ecommerce_postgres|' || customer_id) AS customer_sk,
    strftime(order_date, '%Y%m%d')::INT AS date_id, trim(status, ' ') AS order_status,
    total_amount::DECIMAL(18, 2) AS total_amount
FROM open_orders
UNION ALL
SELECT DISTINCT md5('grocery_csv|' || order_id), 'grocery_csv', order_id, md5('grocery_csv|' || user_id), 0, 'N/A', 0
FROM grocery_orders
