WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_returns)
    WINDOW polls AS (PARTITION BY return_id ORDER BY extracted_at)
    QUALIFY row_number() OVER polls = 1
        OR status IS DISTINCT FROM lag(status) OVER polls
        OR reason IS DISTINCT FROM lag(reason) OVER polls
)
SELECT return_id, order_id, customer_id, return_date, reason, status, updated_at,
    return_id || '@' || extracted_at AS scd_id,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY return_id ORDER BY extracted_at) AS valid_to
FROM changes
