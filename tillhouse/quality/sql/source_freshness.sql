WITH polls(source_table, id, extracted_at, loaded_at) AS (
    SELECT 'orders', order_id, extracted_at, order_date FROM shop_orders
    UNION ALL SELECT 'payments', payment_id, extracted_at, payment_date FROM shop_payments
    UNION ALL SELECT 'shipments', shipment_id, extracted_at, shipment_date FROM shop_shipments
    UNION ALL SELECT 'returns', return_id, extracted_at, return_date FROM shop_returns
    UNION ALL SELECT 'customers', customer_id, extracted_at, valid_from FROM shop_customers
    UNION ALL SELECT 'products', product_id, extracted_at, valid_from FROM shop_products
    UNION ALL SELECT entity, entity_id, extracted_at, hire_date::TIMESTAMP FROM shop_lookups WHERE entity = 'employees'
), newest AS (
    SELECT * FROM polls QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY source_table, id)
), limits(source_table, warn_after, error_after) AS (
    VALUES ('orders', 12, 24), ('payments', 12, 24), ('shipments', 24, 48), ('returns', 24, 48),
        ('customers', 48, 72), ('products', 48, 72), ('employees', 720, 1440)
)
SELECT source_table, max(loaded_at) AS max_loaded_at,
    (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > error_after THEN 'error' WHEN age_hours > warn_after THEN 'warn'
        ELSE 'pass' END AS status
FROM limits
LEFT JOIN newest USING (source_table)
GROUP BY source_table, warn_after, error_after
