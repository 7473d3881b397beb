SELECT p.product_id::VARCHAR AS natural_product_id,
    coalesce(trim(p.product_name, ' '), 'Unknown') AS product_name,
    coalesce(trim(c.name, ' '), 'Unknown') AS category_name,
    coalesce(trim(s.name, ' '), 'Unknown') AS supplier_name,
    p.price AS current_price,
    greatest(p._bronze_loaded_at, c._bronze_loaded_at, s._bronze_loaded_at) AS _silver_loaded_at
FROM bronze_products p
LEFT JOIN bronze_lookups c ON c.entity = 'categories' AND c.entity_id = p.category_id
LEFT JOIN bronze_lookups s ON s.entity = 'suppliers' AND s.entity_id = p.supplier_id
