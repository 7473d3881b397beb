SELECT md5('ecommerce_postgres|' || order_id) AS order_sk, order_id AS natural_order_id,
    'ecommerce_postgres' AS _source_system, * EXCLUDE (order_id, warehouse_id, warehouse_name),
    md5('ecommerce_postgres|' || warehouse_id) AS warehouse_sk, warehouse_name
FROM fulfillment_records
