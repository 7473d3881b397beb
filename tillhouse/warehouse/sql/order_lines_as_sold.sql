WITH products AS (
    SELECT *, if(extracted_at = min(extracted_at) OVER (PARTITION BY product_id), '-infinity', extracted_at) AS since
    FROM (SELECT DISTINCT * FROM shop_products)
), customers AS (
    SELECT *, if(extracted_at = min(extracted_at) OVER (PARTITION BY customer_id), '-infinity', extracted_at) AS since
    FROM (SELECT DISTINCT * FROM shop_customers)
)
SELECT line.order_id, line.product_id, quantity, unit_price::DECIMAL(18, 2) AS unit_price,
    subtotal::DECIMAL(18, 2) AS subtotal, placed.customer_id, order_date, trim(status, ' ') AS order_status,
    trim(loyalty_tier, ' ') AS loyalty_tier, price::DECIMAL(18, 2) AS list_price,
    category_id, trim(category.name, ' ') AS category_name, supplier_id, trim(supplier.name, ' ') AS supplier_name
FROM shop_order_items line
LEFT JOIN open_orders placed ON placed.order_id = line.order_id
ASOF LEFT JOIN products ON products.product_id = line.product_id AND order_date >= products.since
ASOF LEFT JOIN customers ON customers.customer_id = placed.customer_id AND order_date >= customers.since
LEFT JOIN current_lookups category ON category.entity = 'categories' AND category.entity_id = category_id
LEFT JOIN current_lookups supplier ON supplier.entity = 'suppliers' AND supplier.entity_id = supplier_id
