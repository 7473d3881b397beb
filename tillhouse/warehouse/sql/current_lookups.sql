SELECT * FROM shop_lookups
QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY extracted_at DESC) = 1
