WITH children(model, column_name, missing_value, severity) AS (
    SELECT 'order_items', 'order_id', order_id, 'warn' FROM combined_shop_lines
    UNION ALL SELECT 'order_items', 'product_id', product_id, 'warn' FROM combined_shop_lines
    UNION ALL SELECT 'payments', 'order_id', order_id, 'warn' FROM open_payments
    UNION ALL SELECT 'shipments', 'order_id', order_id, 'warn' FROM open_shipments
    UNION ALL SELECT 'orders', 'date_id', strftime(order_date, '%Y%m%d')::BIGINT, 'warn' FROM open_orders
    UNION ALL SELECT 'returns', 'order_id', order_id, 'error' FROM open_returns
    UNION ALL SELECT 'shipments', 'warehouse_id', warehouse_id, 'error' FROM open_shipments
    UNION ALL SELECT entity, 'warehouse_id', warehouse_id, 'error' FROM current_lookups WHERE entity = 'employees'
), parents(column_name, missing_value) AS (
    SELECT 'order_id', order_id FROM shop_orders
    UNION SELECT 'product_id', product_id FROM shop_products
    UNION SELECT 'warehouse_id', entity_id FROM shop_lookups WHERE entity = 'warehouses'
    UNION SELECT 'date_id', date_id FROM dim_date
)
SELECT model, column_name, missing_value, count(*) AS n_records, severity
FROM children
ANTI JOIN parents USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
