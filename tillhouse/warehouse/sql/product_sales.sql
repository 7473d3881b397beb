SELECT 'ecommerce_postgres' AS _source_system, p.product_id, p.product_name, p.category_name, p.supplier_name,
    coalesce(sum(l.quantity), 0)::BIGINT AS units, coalesce(sum(l.total_price), 0)::DECIMAL(28, 2) AS revenue
FROM named_shop_products p
LEFT JOIN combined_shop_lines l USING (product_id)
GROUP BY ALL
UNION ALL
SELECT 'grocery_csv', p.product_id, p.product_name, p.department, 'N/A', count(DISTINCT l.order_id), 0
FROM named_grocery_products p
LEFT JOIN distinct_basket_lines l USING (product_id)
GROUP BY ALL
