WITH counts(table_name, source_count, bronze_count) AS (
    SELECT 'orders', count(DISTINCT order_id), (SELECT count(*) FROM bronze_orders) FROM shop_orders
    UNION ALL SELECT 'payments', count(DISTINCT payment_id), (SELECT count(*) FROM bronze_payments) FROM shop_payments
    UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM bronze_order_items) FROM shop_order_items
    UNION ALL SELECT 'products', count(DISTINCT product_id), (SELECT count(*) FROM bronze_products) FROM shop_products
    UNION ALL
    SELECT 'customers', count(DISTINCT customer_id), (SELECT count(*) FROM bronze_customers) FROM shop_customers
)
SELECT *, source_count - bronze_count AS difference,
    CASE WHEN difference = 0 OR difference < 0 AND table_name IN ('orders', 'payments') THEN 'pass' ELSE 'error' END
        AS status
FROM counts
