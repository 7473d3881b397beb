WITH active AS (
    SELECT full_date, count(DISTINCT customer_id) AS customers
    FROM calendar_days
    JOIN open_orders ON order_date::DATE BETWEEN full_date - 29 AND full_date AND year(order_date) >= 2020
    GROUP BY full_date
)
SELECT full_date, total_orders, total_revenue AS revenue,
    sum(total_revenue) OVER (ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)::DECIMAL(28, 2) AS revenue_7d,
    sum(total_revenue) OVER (ORDER BY full_date RANGE INTERVAL 29 DAY PRECEDING)::DECIMAL(28, 2) AS revenue_30d,
    sum(total_revenue) OVER (PARTITION BY date_id // 100 ORDER BY full_date)::DECIMAL(28, 2) AS revenue_mtd,
    sum(total_revenue) OVER (PARTITION BY date_id // 10000 ORDER BY full_date)::DECIMAL(28, 2) AS revenue_ytd,
    coalesce(customers, 0) AS active_customers_30d
FROM mart_sales_performance_daily
LEFT JOIN active USING (full_date)
