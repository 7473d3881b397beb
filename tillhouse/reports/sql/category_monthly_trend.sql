WITH grid AS (
    SELECT category_name,
        unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sold_lines))::DATE
            AS month_start
    FROM (SELECT DISTINCT category_name FROM sold_lines)
), monthly AS (
    SELECT category_name, month_start, coalesce(sum(subtotal), 0)::DECIMAL(28, 2) AS revenue
    FROM grid
    LEFT JOIN sold_lines USING (category_name, month_start)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(revenue) OVER series AS month_ago, lag(revenue, 12) OVER series AS year_ago
    FROM monthly
    WINDOW series AS (PARTITION BY category_name ORDER BY month_start)
)
SELECT category_name, month_start, revenue, month_ago AS previous_month_revenue, year_ago AS previous_year_revenue,
    CASE WHEN month_ago > 0 THEN (revenue - month_ago)::DOUBLE / month_ago::DOUBLE END AS month_growth,
    CASE WHEN year_ago > 0 THEN (revenue - year_ago)::DOUBLE / year_ago::DOUBLE END AS year_growth
FROM compared
