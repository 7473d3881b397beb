WITH sold AS (
    SELECT product_id, count(*) AS n, count(order_id) AS orders, sum(quantity) AS units, sum(total_price) AS revenue,
        sum(coalesce(unit_price, 0)) AS prices
    FROM combined_shop_lines
    GROUP BY product_id
), reasons AS (
    SELECT product_id, reason, count(DISTINCT order_id) AS returned
    FROM shop_order_items
    JOIN approved_returns USING (order_id)
    GROUP BY ALL
), commonest AS (
    SELECT *, sum(returned) OVER (PARTITION BY product_id) AS all_returned
    FROM reasons
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY returned DESC, reason DESC NULLS LAST) = 1
)
SELECT md5('ecommerce_postgres|' || product_id) AS product_sk, product_name, category_name,
    'N/A' AS sub_category_name, supplier_name, coalesce(price, 0)::DECIMAL(18, 2) AS current_price,
    coalesce(orders, 0) AS total_orders, coalesce(units, 0)::BIGINT AS total_units_sold,
    coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue,
    coalesce(sign(prices) * (((abs(prices) * 200)::HUGEINT + n) // (2 * n)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_selling_price,
    coalesce(all_returned, 0)::BIGINT AS total_return_orders,
    (total_return_orders * 20000 + orders) // (2 * nullif(orders, 0)) / 10000 AS return_rate,
    coalesce(reason, 'N/A') AS top_return_reason, coalesce(returned, 0) AS top_reason_count
FROM named_shop_products
LEFT JOIN sold USING (product_id)
LEFT JOIN commonest USING (product_id)
