WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_shipments)
    WINDOW polls AS (PARTITION BY shipment_id ORDER BY extracted_at)
    QUALIFY row_number() OVER polls = 1
        OR status IS DISTINCT FROM lag(status) OVER polls
        OR carrier IS DISTINCT FROM lag(carrier) OVER polls
        OR warehouse_id IS DISTINCT FROM lag(warehouse_id) OVER polls
)
SELECT shipment_id, order_id, warehouse_id, shipment_date, carrier, status, updated_at,
    shipment_id || '@' || extracted_at AS scd_id,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY shipment_id ORDER BY extracted_at) AS valid_to
FROM changes
