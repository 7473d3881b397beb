SELECT p.product_id,
    coalesce(trim(p.product_name, ' '), 'Unknown') AS product_name,
    coalesce(trim(d.name, ' '), 'Unknown') AS department,
    coalesce(trim(a.name, ' '), 'Unknown') AS aisle
FROM grocery_products p
LEFT JOIN grocery_shelves d ON d.kind = 'department' AND d.shelf_id = p.department_id
LEFT JOIN grocery_shelves a ON a.kind = 'aisle' AND a.shelf_id = p.aisle_id
