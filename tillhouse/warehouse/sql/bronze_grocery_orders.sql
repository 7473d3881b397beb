SELECT order_id, user_id, eval_set, order_number, order_day_of_week, order_hour_of_day, days_since_prior_order,
    'grocery_csv' AS _source_system, TIMESTAMP '2026-01-01' AS _bronze_loaded_at, DATE '2026-01-01' AS _bronze_load_date
FROM grocery_orders
