WITH polls(source_table, id, content, updated_at, extracted_at) AS (
    SELECT 'orders', order_id, json_array(customer_id, order_date, status, total_amount), updated_at, extracted_at
    FROM shop_orders
    UNION ALL
    SELECT 'payments', payment_id, json_array(order_id, payment_method, amount, payment_date, status),
        updated_at, extracted_at
    FROM shop_payments
    UNION ALL
    SELECT 'shipments', shipment_id, json_array(order_id, warehouse_id, shipment_date, carrier, status),
        updated_at, extracted_at
    FROM shop_shipments
    UNION ALL
    SELECT 'returns', return_id, json_array(order_id, customer_id, return_date, reason, status),
        updated_at, extracted_at
    FROM shop_returns
    UNION ALL
    SELECT 'customers', customer_id,
        json_array(first_name, last_name, email, phone, address, loyalty_tier, valid_from, valid_to, is_current),
        updated_at, extracted_at
    FROM shop_customers
    UNION ALL
    SELECT 'products', product_id,
        json_array(product_name, category_id, supplier_id, price, valid_from, valid_to, is_current),
        updated_at, extracted_at
    FROM shop_products
    UNION ALL
    SELECT entity, entity_id,
        json_array(name, parent_category_id, email, phone, country, location, capacity, first_name, hire_date,
            warehouse_id),
        updated_at, extracted_at
    FROM shop_lookups
    WHERE entity IN ('categories', 'suppliers', 'warehouses', 'employees')
), pending AS (
    SELECT source_table, arg_max_null(updated_at, extracted_at) AS updated_at
    FROM polls
    GROUP BY source_table, id
    HAVING arg_max(content, extracted_at)
        IS DISTINCT FROM arg_max(content, extracted_at) FILTER (extracted_at <= TIMESTAMP '2025-07-01')
    UNION ALL
    SELECT 'order_items', updated_at FROM shop_order_items WHERE extracted_at > TIMESTAMP '2025-07-01'
)
SELECT source_table, count(p.source_table) AS pending_rows,
    count(*) FILTER (updated_at > TIMESTAMP '2025-07-01') AS taken_rows,
    count(*) FILTER (updated_at <= TIMESTAMP '2025-07-01') AS missed_late,
    count(p.source_table) FILTER (updated_at IS NULL) AS missed_null
FROM unnest(['orders', 'payments', 'shipments', 'returns', 'customers', 'products', 'order_items',
    'categories', 'suppliers', 'warehouses', 'employees']) sources(source_table)
LEFT JOIN pending p USING (source_table)
GROUP BY source_table
