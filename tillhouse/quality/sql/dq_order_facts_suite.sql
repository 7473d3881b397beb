WITH results(model, column_name, check_name, severity, failures) AS (
    SELECT 'fact_orders', 'order_sk', 'not_null', 'error', count(*) FROM fact_orders WHERE order_sk IS NULL
    UNION ALL SELECT 'fact_orders', 'customer_sk', 'not_null', 'error', count(*)
        FROM fact_orders WHERE customer_sk IS NULL
    UNION ALL SELECT 'fact_order_items', 'order_item_sk', 'not_null', 'error', count(*)
        FROM fact_order_items WHERE order_item_sk IS NULL
    UNION ALL SELECT 'fact_order_items', 'order_sk', 'not_null', 'error', count(*)
        FROM fact_order_items WHERE order_sk IS NULL
    UNION ALL SELECT 'fact_order_items', 'product_sk', 'not_null', 'error', count(*)
        FROM fact_order_items WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_orders', 'order_sk', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM fact_orders GROUP BY order_sk HAVING count(order_sk) > 1)
    UNION ALL SELECT 'fact_orders', 'total_amount', 'range', 'error', count(*) FROM fact_orders WHERE total_amount < 0
    UNION ALL SELECT 'fact_orders', 'order_status', 'accepted_values', 'error', count(DISTINCT order_status)
        FROM fact_orders WHERE order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'N/A')
    UNION ALL SELECT 'fact_order_items', 'order_item_sk', 'unique', 'warn', least(count(*), 1)
        FROM (SELECT 1 FROM fact_order_items GROUP BY order_item_sk HAVING count(order_item_sk) > 1)
    UNION ALL SELECT 'fact_orders', 'date_id', 'range', 'warn', count(*) FROM fact_orders WHERE date_id > 20260101
    UNION ALL SELECT 'fact_orders', 'date_id', 'relationships', 'warn', count(date_id)
        FROM fact_orders ANTI JOIN dim_date USING (date_id) WHERE _source_system = 'ecommerce_postgres'
    UNION ALL SELECT 'fact_order_items', 'order_sk', 'relationships', 'warn', count(order_sk)
        FROM fact_order_items ANTI JOIN fact_orders USING (order_sk) WHERE _source_system = 'ecommerce_postgres'
    UNION ALL SELECT 'fact_order_items', 'product_sk', 'relationships', 'warn', count(product_sk)
        FROM fact_order_items ANTI JOIN dim_products USING (product_sk) WHERE _source_system = 'ecommerce_postgres'
)
SELECT *, CASE failures WHEN 0 THEN 'pass' ELSE severity END AS status FROM results
