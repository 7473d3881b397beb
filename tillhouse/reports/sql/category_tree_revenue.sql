SELECT ancestor AS category_id, count(DISTINCT a.category_id) AS subtree_categories,
    coalesce(sum(subtotal) FILTER (a.category_id = ancestor), 0)::DECIMAL(28, 2) AS own_revenue,
    coalesce(sum(subtotal), 0)::DECIMAL(28, 2) AS subtree_revenue, count(DISTINCT order_id) AS subtree_orders
FROM category_ancestors a
LEFT JOIN current_products USING (category_id)
LEFT JOIN shop_order_items USING (product_id)
GROUP BY ancestor
