WITH measured AS (
    SELECT warehouse_id, warehouse_name, count(*) AS records, count(DISTINCT order_id) AS orders,
        avg(hours_to_process) AS avg_hours_to_process, avg(hours_to_ship) AS avg_hours_to_ship,
        avg(hours_to_deliver) AS avg_hours_to_deliver, avg(total_fulfillment_hours) AS avg_total_hours,
        list_sort(list(total_fulfillment_hours) FILTER (total_fulfillment_hours IS NOT NULL)) AS hours
    FROM fulfillment_records
    GROUP BY warehouse_id, warehouse_name
)
SELECT * EXCLUDE (hours), hours[(len(hours) + 1) // 2] AS median_total_hours,
    hours[(9 * len(hours) + 9) // 10] AS p90_total_hours
FROM measured
