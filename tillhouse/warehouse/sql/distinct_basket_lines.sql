SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered
FROM grocery_order_products
WHERE file_set IN ('prior', 'train')
