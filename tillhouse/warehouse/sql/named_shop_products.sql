SELECT p.product_id, p.price,
    coalesce(trim(p.product_name, ' '), 'Unknown') AS product_name,
    coalesce(trim(c.name, ' '), 'Unknown') AS category_name,
    coalesce(trim(s.name, ' '), 'Unknown') AS supplier_name
FROM current_products p
LEFT JOIN current_lookups c ON c.entity = 'categories' AND c.entity_id = p.category_id
LEFT JOIN current_lookups s ON s.entity = 'suppliers' AND s.entity_id = p.supplier_id
