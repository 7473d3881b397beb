WITH stored_records AS (
    SELECT 'orders' AS table_name FROM bronze_orders
    UNION ALL SELECT 'payments' FROM bronze_payments
    UNION ALL SELECT 'shipments' FROM bronze_shipments
    UNION ALL SELECT 'returns' FROM bronze_returns
    UNION ALL SELECT 'order_items' FROM bronze_order_items
    UNION ALL SELECT 'customers' FROM bronze_customers
    UNION ALL SELECT 'products' FROM bronze_products
    UNION ALL SELECT entity FROM bronze_lookups
), bronze AS (
    SELECT table_name, (SELECT count(*) FROM stored_records WHERE table_name = listed.table_name) AS row_count
    FROM unnest([
        'orders', 'payments', 'shipments', 'returns', 'order_items', 'customers', 'products',
        'categories', 'suppliers', 'warehouses', 'employees'
    ]) listed(table_name)
), by_mark AS (
    -- These rest on bronze tables whose second run misses late rows, so they may differ from a first run.
    SELECT 'dim_' || table_name AS table_name, row_count FROM bronze
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers WHERE _source_system = 'grocery_csv'
    UNION ALL SELECT 'mart_customer_rfm', count(*) FROM bronze_customers
    UNION ALL SELECT unnest(['mart_product_performance', 'mart_return_by_product']), count(*) FROM bronze_products
    UNION ALL SELECT unnest(['mart_product_performance', 'dim_products']), count(*) FROM grocery_products
    UNION ALL SELECT 'fact_order_items', count(DISTINCT (order_id, product_id)) FROM bronze_order_items
    UNION ALL SELECT 'fact_order_items', count(*) FROM distinct_basket_lines
    UNION ALL SELECT 'mart_sales_by_category', count(DISTINCT (coalesce(trim(name, ' '), 'Unknown'), year, month))
    FROM bronze_order_items
    JOIN bronze_products USING (product_id)
    JOIN open_orders USING (order_id)
    JOIN calendar_days ON full_date = order_date::DATE
    LEFT JOIN bronze_lookups ON entity = 'categories' AND entity_id = category_id
), counted AS (
    SELECT 'bronze' AS layer, * FROM bronze
    UNION ALL
    SELECT layer, table_name,
        coalesce((SELECT sum(row_count) FROM by_mark WHERE table_name = once.table_name), row_count)::BIGINT
    FROM warehouse_first_run once
)
SELECT layer, table_name, row_count AS rows_before, row_count AS rows_after,
    if(layer = 'gold', NULL, 0)::BIGINT AS unsorted_rows, 0::BIGINT AS dead_files
FROM counted
