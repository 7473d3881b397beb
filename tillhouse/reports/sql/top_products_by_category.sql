SELECT _source_system, category_name,
    row_number() OVER (PARTITION BY _source_system, category_name ORDER BY revenue DESC, units DESC, product_id)::INT
        AS position,
    product_id, product_name, units, revenue
FROM product_sales
WHERE units > 0
QUALIFY position <= 10
