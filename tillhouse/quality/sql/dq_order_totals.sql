SELECT md5('ecommerce_postgres|' || order_id) AS order_sk, total_amount::DECIMAL(18, 2) AS total_amount,
    sum(subtotal)::DECIMAL(28, 2) AS sum_items,
    abs(total_amount - coalesce(sum(subtotal), 0))::DECIMAL(28, 2) AS difference
FROM open_orders o
LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, o.total_amount
HAVING difference > 0.10
