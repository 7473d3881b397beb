SELECT md5('ecommerce_postgres|' || entity_id) AS employee_sk, 'ecommerce_postgres' AS _source_system,
    entity_id AS natural_employee_id, trim(first_name, ' ') AS first_name, trim(name, ' ') AS last_name,
    trim(email, ' ') AS email, hire_date, md5('ecommerce_postgres|' || warehouse_id) AS warehouse_sk
FROM current_lookups
WHERE entity = 'employees'
