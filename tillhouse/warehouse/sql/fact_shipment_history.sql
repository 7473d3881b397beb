SELECT md5('ecommerce_postgres|' || scd_id) AS event_sk,
    md5('ecommerce_postgres|' || shipment_id) AS shipment_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    md5('ecommerce_postgres|' || warehouse_id) AS warehouse_sk,
    'ecommerce_postgres' AS _source_system,
    shipment_id AS natural_shipment_id, trim(carrier, ' ') AS carrier, trim(status, ' ') AS shipment_status,
    valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
    (valid_to IS NULL)::INT AS is_current_status
FROM snapshot_shipments
