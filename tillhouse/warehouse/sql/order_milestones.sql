SELECT order_id,
    min(extracted_at) FILTER (trim(status, ' ') = 'PENDING') AS pending_at,
    min(extracted_at) FILTER (trim(status, ' ') = 'PROCESSING') AS processing_at,
    min(extracted_at) FILTER (trim(status, ' ') = 'SHIPPED') AS shipped_at,
    min(extracted_at) FILTER (trim(status, ' ') = 'DELIVERED') AS delivered_at
FROM shop_orders
GROUP BY order_id
