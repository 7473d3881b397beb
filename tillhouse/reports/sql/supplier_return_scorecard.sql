SELECT s.entity_id AS supplier_id, trim(s.name, ' ') AS supplier_name, count(DISTINCT p.product_id) AS products,
    coalesce(sum(l.subtotal), 0)::DECIMAL(28, 2) AS revenue, count(DISTINCT l.order_id) AS orders,
    count(DISTINCT l.order_id) FILTER (l.order_id IN (SELECT order_id FROM approved_returns)) AS returned_orders,
    count(DISTINCT l.order_id) FILTER (l.order_id IN (SELECT order_id FROM approved_returns WHERE reason = 'DEFECTIVE'))
        AS defective_orders,
    count(DISTINCT l.order_id) FILTER (l.order_id IN (SELECT order_id FROM approved_returns))
        / nullif(count(DISTINCT l.order_id), 0) AS return_rate
FROM current_lookups s
LEFT JOIN current_products p ON p.supplier_id = s.entity_id
LEFT JOIN shop_order_items l ON l.product_id = p.product_id
WHERE s.entity = 'suppliers'
GROUP BY s.entity_id, s.name
