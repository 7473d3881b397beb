WITH placed AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM open_orders
    WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2029
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_later,
    count(DISTINCT customer_id) AS customers, count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT customer_id) / any_value(members) AS retention
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM placed GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month_start
