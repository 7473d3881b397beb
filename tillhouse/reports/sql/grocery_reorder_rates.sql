SELECT coalesce(department, 'Unknown') AS department, coalesce(aisle, 'Unknown') AS aisle,
    count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users,
    avg(reordered) FILTER (reordered IN (0, 1)) AS reorder_rate, avg(add_to_cart_order) AS avg_cart_position
FROM distinct_basket_lines
LEFT JOIN named_grocery_products USING (product_id)
LEFT JOIN (SELECT DISTINCT order_id, user_id FROM grocery_orders) USING (order_id)
GROUP BY ALL
