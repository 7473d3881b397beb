-- One row per cell of every version, order line and current row.
WITH records AS (
    SELECT 'orders' AS model, order_id AS id, COLUMNS(*)::VARCHAR FROM snapshot_orders
    UNION ALL BY NAME SELECT 'payments' AS model, payment_id AS id, COLUMNS(*)::VARCHAR FROM snapshot_payments
    UNION ALL BY NAME SELECT 'shipments' AS model, shipment_id AS id, COLUMNS(*)::VARCHAR FROM snapshot_shipments
    UNION ALL BY NAME SELECT 'returns' AS model, return_id AS id, COLUMNS(*)::VARCHAR FROM snapshot_returns
    UNION ALL BY NAME SELECT 'order_items' AS model, order_id AS id, COLUMNS(*)::VARCHAR FROM shop_order_items
    UNION ALL BY NAME SELECT 'customers' AS model, customer_id AS id, COLUMNS(*)::VARCHAR FROM current_customers
    UNION ALL BY NAME SELECT 'products' AS model, product_id AS id, COLUMNS(*)::VARCHAR FROM current_products
    UNION ALL BY NAME SELECT entity AS model, entity_id AS id, COLUMNS(*)::VARCHAR FROM current_lookups
)
SELECT model, id, column_name, value
FROM records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_id, order_id, product_id, warehouse_id, order_date, status, payment_method, carrier, reason, quantity,
    email, loyalty_tier, valid_from, is_current, product_name, name, country, location, capacity
))
