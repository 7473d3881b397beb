WITH ranges(model, id, valid_from, valid_to) AS (
    SELECT 'orders', natural_order_id, valid_from, valid_to FROM fact_orders_history
    UNION SELECT 'payments', natural_payment_id, valid_from, valid_to FROM fact_payment_history
    UNION SELECT 'shipments', natural_shipment_id, valid_from, valid_to FROM fact_shipment_history
    UNION SELECT 'returns', natural_return_id, valid_from, valid_to FROM fact_returns_history
    UNION SELECT 'customers', customer_id, valid_from, valid_to FROM shop_customers
    UNION SELECT 'products', product_id, valid_from, valid_to FROM shop_products
)
SELECT *, lead(valid_from) OVER (PARTITION BY model, id ORDER BY valid_from, valid_to) AS next_start
FROM ranges
WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL
