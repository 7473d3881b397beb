WITH lines AS (
    SELECT 'ecommerce_postgres' AS source, * FROM combined_shop_lines
    UNION ALL BY NAME
    SELECT 'grocery_csv' AS source, 1 AS quantity, * FROM distinct_basket_lines
)
SELECT md5(source || '|' || order_id || '|' || product_id) AS order_item_sk,
    md5(source || '|' || order_id) AS order_sk, md5(source || '|' || product_id) AS product_sk,
    source AS _source_system, quantity, unit_price, total_price, add_to_cart_order, reordered AS is_reordered
FROM lines
