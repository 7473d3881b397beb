SELECT file_set, order_id, product_id, add_to_cart_order, reordered,
    'grocery_csv' AS _source_system, TIMESTAMP '2026-01-01' AS _bronze_loaded_at, DATE '2026-01-01' AS _bronze_load_date
FROM grocery_order_products
WHERE file_set IN ('prior', 'train')
