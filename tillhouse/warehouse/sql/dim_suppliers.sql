SELECT md5('ecommerce_postgres|' || entity_id) AS supplier_sk, 'ecommerce_postgres' AS _source_system,
    entity_id AS natural_supplier_id, trim(name, ' ') AS supplier_name, trim(email, ' ') AS supplier_email,
    trim(phone, ' ') AS supplier_phone, trim(country, ' ') AS supplier_country
FROM current_lookups
WHERE entity = 'suppliers'
