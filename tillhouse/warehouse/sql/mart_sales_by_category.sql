WITH monthly AS (
    SELECT category_name, year, quarter, month, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
        coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM approved_returns)) AS returned_orders
    FROM combined_shop_lines
    JOIN named_shop_products USING (product_id)
    JOIN open_orders USING (order_id)
    JOIN calendar_days ON full_date = order_date::DATE
    GROUP BY category_name, year, quarter, month
)
SELECT category_name, 'N/A' AS sub_category_name, year, quarter, month,
    orders AS total_orders, units AS total_units_sold, revenue AS total_revenue,
    (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + orders) // (2 * orders)) * 0.01)::DECIMAL(18, 2)
        AS avg_order_value,
    (sign(revenue) * sign(units) * (((abs(revenue) * 200)::HUGEINT + abs(units)) // nullif(2 * abs(units), 0)) * 0.01)
        ::DECIMAL(18, 2) AS avg_unit_price,
    returned_orders, (returned_orders * 20000 + orders) // (2 * orders) / 10000 AS return_rate
FROM monthly
