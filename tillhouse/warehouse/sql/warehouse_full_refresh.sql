WITH polls AS (
    SELECT 'orders' AS entity, order_id AS id, status, extracted_at FROM shop_orders
    UNION ALL SELECT 'payments', payment_id, status, extracted_at FROM shop_payments
    UNION ALL SELECT 'shipments', shipment_id, status, extracted_at FROM shop_shipments
    UNION ALL SELECT 'returns', return_id, status, extracted_at FROM shop_returns
)
SELECT entity, trim(status, ' ') AS status, count(*) AS versions, count(*) AS open_versions,
    TIMESTAMP '2026-01-01' AS first_valid_from
FROM (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY extracted_at DESC) = 1)
GROUP BY ALL
