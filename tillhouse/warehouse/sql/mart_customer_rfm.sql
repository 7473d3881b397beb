WITH measured AS (
    SELECT c.customer_sk, c.natural_customer_id, c.first_name, c.last_name, c.email, c.loyalty_tier,
        max(o.order_date)::DATE AS last_order_date, (DATE '2026-01-01' - max(o.order_date)::DATE)::INT AS recency,
        count(o.order_id) AS frequency, coalesce(sum(o.total_amount), 0)::DECIMAL(28, 2) AS monetary
    FROM dim_customers c
    LEFT JOIN open_orders o ON o.customer_id::VARCHAR = c.natural_customer_id
    WHERE c._source_system = 'ecommerce_postgres'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN recency <= 30 AND frequency >= 5 THEN 'VIP' WHEN recency > 90 AND frequency <= 1 THEN 'Churned'
        WHEN recency <= 30 AND frequency <= 2 THEN 'New' ELSE 'Regular' END AS rfm_segment
FROM measured
