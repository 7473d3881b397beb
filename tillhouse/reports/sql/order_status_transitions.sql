WITH stays AS (
    SELECT * FROM (SELECT DISTINCT order_id, trim(status, ' ') AS status, extracted_at FROM shop_orders)
    WINDOW polls AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER polls = 1 OR status IS DISTINCT FROM lag(status) OVER polls
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER polls AS to_status,
        (epoch_us(lead(extracted_at) OVER polls) - epoch_us(extracted_at)) / 3600e6 AS hours
    FROM stays
    WINDOW polls AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY ALL
