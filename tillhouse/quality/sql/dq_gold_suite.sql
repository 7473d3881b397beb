WITH results(model, column_name, check_name, failures) AS (
    SELECT 'mart_customer_rfm', 'customer_sk', 'not_null', count(*) FROM mart_customer_rfm WHERE customer_sk IS NULL
    UNION ALL SELECT 'mart_customer_rfm', 'customer_sk', 'unique', count(*)
        FROM (SELECT 1 FROM mart_customer_rfm GROUP BY customer_sk HAVING count(customer_sk) > 1)
    UNION ALL SELECT 'mart_order_returns_analysis', 'return_sk', 'not_null', count(*)
        FROM mart_order_returns_analysis WHERE return_sk IS NULL
    UNION ALL SELECT 'mart_order_returns_analysis', 'return_sk', 'unique', count(*)
        FROM (SELECT 1 FROM mart_order_returns_analysis GROUP BY return_sk HAVING count(return_sk) > 1)
    UNION ALL SELECT 'mart_fulfillment_times', 'order_sk', 'not_null', count(*)
        FROM mart_fulfillment_times WHERE order_sk IS NULL
    UNION ALL SELECT 'mart_fulfillment_times', 'order_sk', 'unique', count(*)
        FROM (SELECT 1 FROM mart_fulfillment_times GROUP BY order_sk HAVING count(order_sk) > 1)
    UNION ALL SELECT 'mart_sales_performance_daily', 'date_id', 'not_null', count(*)
        FROM mart_sales_performance_daily WHERE date_id IS NULL
    UNION ALL SELECT 'mart_sales_performance_daily', 'date_id', 'unique', count(*)
        FROM (SELECT 1 FROM mart_sales_performance_daily GROUP BY date_id HAVING count(date_id) > 1)
    UNION ALL SELECT 'mart_product_performance', 'product_sk', 'not_null', count(*)
        FROM mart_product_performance WHERE product_sk IS NULL
    UNION ALL SELECT 'mart_product_performance', 'product_sk', 'unique', count(*)
        FROM (SELECT 1 FROM mart_product_performance GROUP BY product_sk HAVING count(product_sk) > 1)
    UNION ALL SELECT 'mart_return_by_product', 'product_sk', 'not_null', count(*)
        FROM mart_return_by_product WHERE product_sk IS NULL
    UNION ALL SELECT 'mart_return_by_product', 'product_sk', 'unique', count(*)
        FROM (SELECT 1 FROM mart_return_by_product GROUP BY product_sk HAVING count(product_sk) > 1)
    UNION ALL SELECT 'mart_order_returns_analysis', 'order_sk', 'not_null', count(*)
        FROM mart_order_returns_analysis WHERE order_sk IS NULL
    UNION ALL SELECT 'mart_order_returns_analysis', 'return_status', 'not_null', count(*)
        FROM mart_order_returns_analysis WHERE return_status IS NULL
    UNION ALL SELECT 'mart_sales_by_category', 'category_name', 'not_null', count(*)
        FROM mart_sales_by_category WHERE category_name IS NULL
    UNION ALL SELECT 'mart_sales_by_category', 'year', 'not_null', count(*)
        FROM mart_sales_by_category WHERE year IS NULL
    UNION ALL SELECT 'mart_sales_by_category', 'month', 'not_null', count(*)
        FROM mart_sales_by_category WHERE month IS NULL
    UNION ALL SELECT 'mart_payment_summary', 'date_id', 'not_null', count(*)
        FROM mart_payment_summary WHERE date_id IS NULL
    UNION ALL SELECT 'mart_payment_summary', 'payment_method', 'not_null', count(*)
        FROM mart_payment_summary WHERE payment_method IS NULL
    UNION ALL SELECT 'mart_customer_rfm', 'rfm_segment', 'accepted_values', count(DISTINCT rfm_segment)
        FROM mart_customer_rfm WHERE rfm_segment NOT IN ('VIP', 'Churned', 'New', 'Regular')
    UNION ALL SELECT 'mart_payment_summary', 'payment_method', 'accepted_values', count(DISTINCT payment_method)
        FROM mart_payment_summary WHERE payment_method NOT IN ('CREDIT_CARD', 'PAYPAL', 'BANK_TRANSFER', 'COD')
    UNION ALL SELECT 'mart_sales_by_category', 'total_revenue', 'range', count(*)
        FROM mart_sales_by_category WHERE total_revenue < 0
    UNION ALL SELECT 'mart_sales_by_category', 'return_rate', 'range', count(*)
        FROM mart_sales_by_category WHERE return_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'mart_return_by_product', 'return_rate', 'range', count(*)
        FROM mart_return_by_product WHERE return_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'mart_payment_summary', 'success_rate', 'range', count(*)
        FROM mart_payment_summary WHERE success_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'mart_payment_summary', 'failure_rate', 'range', count(*)
        FROM mart_payment_summary WHERE failure_rate NOT BETWEEN 0 AND 1
)
SELECT *, CASE failures WHEN 0 THEN 'pass' ELSE 'error' END AS status FROM results
