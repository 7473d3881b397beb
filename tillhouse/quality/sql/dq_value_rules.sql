SELECT 'order_amount' AS rule, order_id AS id, 'error' AS severity FROM open_orders WHERE total_amount < 0
UNION ALL SELECT 'order_date', order_id, 'warn' FROM open_orders WHERE order_date >= TIMESTAMP '2026-01-02'
UNION ALL SELECT 'product_price', product_id, 'error' FROM current_products WHERE price < 0
UNION ALL
SELECT 'warehouse_capacity', entity_id, 'error' FROM current_lookups WHERE entity = 'warehouses' AND capacity < 100
UNION ALL
SELECT 'hire_date', entity_id, 'error' FROM current_lookups WHERE entity = 'employees' AND hire_date > DATE '2026-01-01'
UNION ALL
SELECT kind || '_name', shelf_id, 'error' FROM grocery_shelves WHERE kind IN ('aisle', 'department') AND name = ''
