SELECT order_id, product_id, quantity, unit_price, subtotal, updated_at
FROM shop_order_items
WHERE updated_at > TIMESTAMP '2025-07-01'
