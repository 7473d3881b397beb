SELECT *,
    'grocery_csv' AS _source_system, TIMESTAMP '2026-01-01' AS _bronze_loaded_at, DATE '2026-01-01' AS _bronze_load_date
FROM (
    SELECT 'products' AS source_table, product_id AS source_id, product_name AS name, aisle_id, department_id
    FROM grocery_products
    UNION ALL
    SELECT kind || 's', shelf_id, name, NULL, NULL FROM grocery_shelves WHERE kind IN ('aisle', 'department')
)
