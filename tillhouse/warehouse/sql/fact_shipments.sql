SELECT md5('ecommerce_postgres|' || shipment_id) AS shipment_sk,
    md5('ecommerce_postgres|' || order_id) AS order_sk,
    md5('ecommerce_postgres|' || warehouse_id) AS warehouse_sk,
    'ecommerce_postgres' AS _source_system,
    shipment_id AS natural_shipment_id, order_id AS natural_order_id, warehouse_id AS natural_warehouse_id,
    strftime(shipment_date, '%Y%m%d')::INT AS date_id,
    trim(carrier, ' ') AS carrier, trim(status, ' ') AS shipment_status, shipment_date
FROM open_shipments
