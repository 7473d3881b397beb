SELECT *, count(*) AS n_records
FROM (
    SELECT 'shop_order_items' AS model, order_id, product_id FROM shop_order_items
    UNION ALL
    SELECT 'grocery_order_products', order_id, product_id FROM grocery_order_products
)
GROUP BY model, order_id, product_id
HAVING count(*) > 1
