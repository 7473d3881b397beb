SELECT 'dim_customers' AS table_name, 'silver' AS layer, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', 'silver', count(*) FROM dim_products
UNION ALL SELECT 'dim_suppliers', 'silver', count(*) FROM dim_suppliers
UNION ALL SELECT 'dim_warehouses', 'silver', count(*) FROM dim_warehouses
UNION ALL SELECT 'dim_employees', 'silver', count(*) FROM dim_employees
UNION ALL SELECT 'dim_date', 'silver', count(*) FROM dim_date
UNION ALL SELECT 'fact_orders', 'silver', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'silver', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_payments', 'silver', count(*) FROM fact_payments
UNION ALL SELECT 'fact_shipments', 'silver', count(*) FROM fact_shipments
UNION ALL SELECT 'fact_returns', 'silver', count(*) FROM fact_returns
UNION ALL SELECT 'fact_orders_history', 'silver', count(*) FROM fact_orders_history
UNION ALL SELECT 'fact_payment_history', 'silver', count(*) FROM fact_payment_history
UNION ALL SELECT 'fact_shipment_history', 'silver', count(*) FROM fact_shipment_history
UNION ALL SELECT 'fact_returns_history', 'silver', count(*) FROM fact_returns_history
UNION ALL SELECT 'mart_customer_rfm', 'gold', count(*) FROM mart_customer_rfm
UNION ALL SELECT 'mart_fulfillment_times', 'gold', count(*) FROM mart_fulfillment_times
UNION ALL SELECT 'mart_order_returns_analysis', 'gold', count(*) FROM mart_order_returns_analysis
UNION ALL SELECT 'mart_payment_summary', 'gold', count(*) FROM mart_payment_summary
UNION ALL SELECT 'mart_product_performance', 'gold', count(*) FROM mart_product_performance
UNION ALL SELECT 'mart_return_by_product', 'gold', count(*) FROM mart_return_by_product
UNION ALL SELECT 'mart_sales_by_category', 'gold', count(*) FROM mart_sales_by_category
UNION ALL SELECT 'mart_sales_performance_daily', 'gold', count(*) FROM mart_sales_performance_daily
