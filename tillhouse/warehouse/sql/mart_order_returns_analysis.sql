SELECT r.return_sk, r.order_sk, r.natural_return_id, r.date_id AS return_date_id, r.return_reason, r.return_status,
    o.order_id AS natural_order_id, strftime(o.order_date, '%Y%m%d')::INT AS original_order_date_id,
    o.total_amount::DECIMAL(18, 2) AS original_order_amount, c.customer_sk, c.loyalty_tier
FROM fact_returns r
LEFT JOIN open_orders o ON o.order_id = r.natural_order_id
LEFT JOIN dim_customers c ON c.customer_sk = r.customer_sk
