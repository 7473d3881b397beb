SELECT md5('ecommerce_postgres|' || entity_id) AS warehouse_sk, 'ecommerce_postgres' AS _source_system,
    entity_id AS natural_warehouse_id, trim(name, ' ') AS warehouse_name, trim(location, ' ') AS warehouse_location,
    capacity
FROM current_lookups
WHERE entity = 'warehouses'
