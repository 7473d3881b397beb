SELECT category_name, customer_id, date_trunc('month', order_date)::DATE AS month_start, subtotal
FROM shop_order_items
JOIN named_shop_products USING (product_id)
JOIN open_orders USING (order_id)
WHERE year(order_date) BETWEEN 2020 AND 2029
