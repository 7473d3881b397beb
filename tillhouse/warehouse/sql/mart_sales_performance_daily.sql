SELECT date_id, full_date, day_of_week, is_weekend, count(order_id) AS total_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    coalesce(sum(total_amount)::DOUBLE / count(order_id), 0) AS average_order_value
FROM calendar_days
LEFT JOIN open_orders ON order_date::DATE = full_date
GROUP BY ALL
