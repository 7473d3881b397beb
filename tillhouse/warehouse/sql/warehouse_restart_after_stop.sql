SELECT date_id, total_orders, total_revenue, count(order_id) AS order_versions,
    count(order_id) FILTER (valid_to IS NULL) AS open_versions
FROM mart_sales_performance_daily
LEFT JOIN snapshot_orders ON valid_from::DATE = full_date
GROUP BY ALL
