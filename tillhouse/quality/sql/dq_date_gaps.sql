WITH days(series, date) AS (
    SELECT 'dim_date', full_date FROM calendar_days
    UNION SELECT 'orders', order_date::DATE FROM open_orders
    UNION SELECT 'payments', payment_date::DATE FROM open_payments
    UNION SELECT 'shipments', shipment_date::DATE FROM open_shipments
    UNION SELECT 'returns', return_date::DATE FROM open_returns
)
SELECT later.series, earlier.date AS prev_date, later.date, (later.date - earlier.date)::INT AS gap_days
FROM days later
ASOF JOIN days earlier ON later.series = earlier.series AND later.date > earlier.date
WHERE later.date - earlier.date > 1
