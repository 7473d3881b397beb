WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
    WINDOW polls AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER polls = 1
        OR status IS DISTINCT FROM lag(status) OVER polls
        OR total_amount IS DISTINCT FROM lag(total_amount) OVER polls
)
SELECT order_id, customer_id, order_date, status, total_amount, updated_at,
    order_id || '@' || extracted_at AS scd_id,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM changes
