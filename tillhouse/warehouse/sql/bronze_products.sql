WITH first_run AS (
    SELECT *, TIMESTAMP '2025-07-01' AS loaded_at FROM shop_products WHERE extracted_at <= TIMESTAMP '2025-07-01'
), second_run AS (
    SELECT *, TIMESTAMP '2026-01-01' AS loaded_at FROM current_products
    WHERE updated_at > coalesce((SELECT max(loaded_at) FROM first_run), TIMESTAMP '2000-01-01')
)
SELECT product_id, product_name, category_id, supplier_id, price::DECIMAL(18, 2) AS price,
    valid_from, valid_to, is_current::VARCHAR AS is_current,
    'ecommerce_postgres' AS _source_system, loaded_at AS _bronze_loaded_at, loaded_at::DATE AS _bronze_load_date
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, extracted_at DESC) = 1
