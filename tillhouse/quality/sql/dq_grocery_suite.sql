WITH aisles AS (SELECT * FROM grocery_shelves WHERE kind = 'aisle'),
departments AS (SELECT * FROM grocery_shelves WHERE kind = 'department'),
prior_lines AS (SELECT * FROM grocery_order_products WHERE file_set = 'prior'),
train_lines AS (SELECT * FROM grocery_order_products WHERE file_set = 'train'),
results(model, column_name, check_name, failures) AS (
    SELECT 'aisles', '*', 'row_count', (count(*) = 0)::BIGINT FROM aisles
    UNION ALL SELECT 'departments', '*', 'row_count', (count(*) = 0)::BIGINT FROM departments
    UNION ALL SELECT 'products', '*', 'row_count', (count(*) = 0)::BIGINT FROM grocery_products
    UNION ALL SELECT 'orders', '*', 'row_count', (count(*) = 0)::BIGINT FROM grocery_orders
    UNION ALL SELECT 'order_products_prior', '*', 'row_count', (count(*) = 0)::BIGINT FROM prior_lines
    UNION ALL SELECT 'order_products_train', '*', 'row_count', (count(*) = 0)::BIGINT FROM train_lines
    UNION ALL SELECT 'aisles', 'shelf_id', 'unique', count(*)
        FROM (SELECT 1 FROM aisles GROUP BY shelf_id HAVING count(shelf_id) > 1)
    UNION ALL SELECT 'aisles', 'name', 'not_null', count(*) FROM aisles WHERE name IS NULL
    UNION ALL SELECT 'aisles', 'name', 'not_empty', count(*) FROM aisles WHERE name = ''
    UNION ALL SELECT 'departments', 'shelf_id', 'unique', count(*)
        FROM (SELECT 1 FROM departments GROUP BY shelf_id HAVING count(shelf_id) > 1)
    UNION ALL SELECT 'departments', 'name', 'not_null', count(*) FROM departments WHERE name IS NULL
    UNION ALL SELECT 'departments', 'name', 'not_empty', count(*) FROM departments WHERE name = ''
    UNION ALL SELECT 'products', 'product_id', 'unique', count(*)
        FROM (SELECT 1 FROM grocery_products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'products', 'product_name', 'not_null', count(*) FROM grocery_products WHERE product_name IS NULL
    UNION ALL SELECT 'products', 'aisle_id', 'not_null', count(*) FROM grocery_products WHERE aisle_id IS NULL
    UNION ALL SELECT 'products', 'department_id', 'not_null', count(*) FROM grocery_products WHERE department_id IS NULL
    UNION ALL SELECT 'orders', 'order_id', 'unique', count(*)
        FROM (SELECT 1 FROM grocery_orders GROUP BY order_id HAVING count(order_id) > 1)
    UNION ALL SELECT 'orders', 'user_id', 'not_null', count(*) FROM grocery_orders WHERE user_id IS NULL
    UNION ALL SELECT 'orders', 'eval_set', 'not_null', count(*) FROM grocery_orders WHERE eval_set IS NULL
    UNION ALL SELECT 'orders', 'eval_set', 'accepted_values', count(DISTINCT eval_set)
        FROM grocery_orders WHERE eval_set NOT IN ('prior', 'train', 'test')
    UNION ALL SELECT 'order_products_prior', 'add_to_cart_order', 'not_null', count(*)
        FROM prior_lines WHERE add_to_cart_order IS NULL
    UNION ALL SELECT 'order_products_prior', 'reordered', 'not_null', count(*) FROM prior_lines WHERE reordered IS NULL
    UNION ALL SELECT 'order_products_prior', 'reordered', 'accepted_values', count(DISTINCT reordered)
        FROM prior_lines WHERE reordered NOT IN (0, 1)
    UNION ALL SELECT 'order_products_train', 'add_to_cart_order', 'not_null', count(*)
        FROM train_lines WHERE add_to_cart_order IS NULL
    UNION ALL SELECT 'order_products_train', 'reordered', 'not_null', count(*) FROM train_lines WHERE reordered IS NULL
    UNION ALL SELECT 'order_products_train', 'reordered', 'accepted_values', count(DISTINCT reordered)
        FROM train_lines WHERE reordered NOT IN (0, 1)
)
SELECT *, CASE failures WHEN 0 THEN 'pass' ELSE 'error' END AS status FROM results
