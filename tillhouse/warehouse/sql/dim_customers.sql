SELECT md5('ecommerce_postgres|' || customer_id) AS customer_sk,
    'ecommerce_postgres' AS _source_system,
    customer_id::VARCHAR AS natural_customer_id,
    coalesce(trim(first_name, ' '), 'Unknown') AS first_name,
    coalesce(trim(last_name, ' '), 'Unknown') AS last_name,
    coalesce(trim(email, ' '), 'Unknown') AS email,
    coalesce(trim(phone, ' '), 'Unknown') AS phone,
    coalesce(trim(address, ' '), 'Unknown') AS address,
    CASE WHEN loyalty_tier IS NULL THEN 'Unknown'
        WHEN NOT regexp_full_match(loyalty_tier, '[A-Za-z]+') THEN loyalty_tier
        WHEN lower(loyalty_tier) IN ('bronz', 'bronze') THEN 'Bronze'
        WHEN lower(loyalty_tier) IN ('silvr', 'silver') THEN 'Silver'
        WHEN lower(loyalty_tier) IN ('gol', 'gold') THEN 'Gold'
        WHEN lower(loyalty_tier) IN ('plat', 'platinum') THEN 'Platinum'
        ELSE loyalty_tier END AS loyalty_tier,
    valid_from AS customer_since
FROM current_customers
UNION ALL
SELECT DISTINCT md5('grocery_csv|' || user_id), 'grocery_csv', user_id::VARCHAR,
    'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL::TIMESTAMP
FROM grocery_orders
