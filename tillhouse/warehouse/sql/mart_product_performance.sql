WITH returned AS (
    SELECT 'ecommerce_postgres' AS _source_system, product_id, count(DISTINCT return_id) AS n
    FROM shop_order_items
    JOIN open_returns USING (order_id)
    GROUP BY ALL
)
SELECT md5(_source_system || '|' || product_id) AS product_sk, product_name, category_name, supplier_name,
    units AS total_quantity_sold, revenue AS total_revenue_generated, coalesce(n, 0) AS return_count,
    CASE WHEN units > 0 THEN return_count / units ELSE 0 END AS return_rate
FROM product_sales
LEFT JOIN returned USING (_source_system, product_id)
