WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_payments)
    WINDOW polls AS (PARTITION BY payment_id ORDER BY extracted_at)
    QUALIFY row_number() OVER polls = 1
        OR status IS DISTINCT FROM lag(status) OVER polls
        OR amount IS DISTINCT FROM lag(amount) OVER polls
)
SELECT payment_id, order_id, payment_method, amount, payment_date, status, updated_at,
    payment_id || '@' || extracted_at AS scd_id,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY payment_id ORDER BY extracted_at) AS valid_to
FROM changes
