SELECT order_id, product_id, coalesce(sum(quantity), 1)::BIGINT AS quantity,
    max(unit_price)::DECIMAL(18, 2) AS unit_price, sum(subtotal)::DECIMAL(18, 2) AS total_price
FROM shop_order_items
GROUP BY ALL
