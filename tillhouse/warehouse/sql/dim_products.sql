SELECT md5('ecommerce_postgres|' || product_id) AS product_sk, 'ecommerce_postgres' AS _source_system,
    product_id::VARCHAR AS natural_product_id, product_name, category_name, 'N/A' AS sub_category_name, supplier_name,
    price::DECIMAL(18, 2) AS current_price
FROM named_shop_products
UNION ALL
SELECT md5('grocery_csv|' || product_id), 'grocery_csv', product_id::VARCHAR, product_name, department, aisle, 'N/A',
    NULL
FROM named_grocery_products
