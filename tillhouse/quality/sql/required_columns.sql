SELECT model, unnest(string_split(required, ' ')) AS column_name
FROM (VALUES
    ('orders', 'customer_id order_date status'),
    ('payments', 'order_id payment_method status'),
    ('shipments', 'order_id carrier status'),
    ('returns', 'order_id reason status'),
    ('order_items', 'order_id product_id quantity'),
    ('customers', 'email loyalty_tier valid_from is_current'),
    ('products', 'product_name valid_from is_current'),
    ('categories', 'name'),
    ('suppliers', 'name email country'),
    ('warehouses', 'name location capacity'),
    ('employees', 'email warehouse_id')
) models(model, required)
