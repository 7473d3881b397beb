WITH first_run AS (
    SELECT *, TIMESTAMP '2025-07-01' AS loaded_at FROM shop_lookups WHERE extracted_at <= TIMESTAMP '2025-07-01'
), second_run AS (
    SELECT *, TIMESTAMP '2026-01-01' AS loaded_at FROM current_lookups
    WHERE updated_at > coalesce(
        (SELECT max(loaded_at) FROM first_run WHERE entity = current_lookups.entity), TIMESTAMP '2000-01-01')
)
SELECT entity, entity_id, name, parent_category_id, email, phone, country, location, capacity,
    first_name, hire_date, warehouse_id,
    'ecommerce_postgres' AS _source_system, loaded_at AS _bronze_loaded_at, loaded_at::DATE AS _bronze_load_date
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
WHERE entity IN ('categories', 'suppliers', 'warehouses', 'employees')
QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY loaded_at DESC, extracted_at DESC) = 1
