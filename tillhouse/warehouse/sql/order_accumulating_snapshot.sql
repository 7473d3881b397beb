SELECT order_id, customer_id, order_date, trim(status, ' ') AS order_status,
    total_amount::DECIMAL(18, 2) AS total_amount,
    (SELECT count(*) FROM shop_order_items WHERE order_id = o.order_id) AS line_count,
    (SELECT coalesce(sum(quantity), 0)::BIGINT FROM shop_order_items WHERE order_id = o.order_id) AS units,
    (SELECT coalesce(sum(subtotal), 0)::DECIMAL(28, 2) FROM shop_order_items WHERE order_id = o.order_id) AS line_total,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM open_payments
        WHERE order_id = o.order_id AND trim(status, ' ') = 'SUCCESS') AS paid_amount,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM open_payments
        WHERE order_id = o.order_id AND trim(status, ' ') = 'REFUNDED') AS refunded_amount,
    (SELECT count(*) FROM open_shipments WHERE order_id = o.order_id) AS shipment_count,
    (SELECT min(shipment_date) FROM open_shipments WHERE order_id = o.order_id) AS first_shipment_date,
    (SELECT count(*) FROM open_returns WHERE order_id = o.order_id) AS return_count,
    (SELECT count(*) FROM approved_returns WHERE order_id = o.order_id) AS approved_returns,
    pending_at, delivered_at
FROM open_orders o
JOIN order_milestones USING (order_id)
