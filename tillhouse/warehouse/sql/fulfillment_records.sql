SELECT m.*,
    date_diff('hour', pending_at, processing_at) AS hours_to_process,
    date_diff('hour', processing_at, shipped_at) AS hours_to_ship,
    date_diff('hour', shipped_at, delivered_at) AS hours_to_deliver,
    date_diff('hour', pending_at, delivered_at) AS total_fulfillment_hours,
    w.entity_id AS warehouse_id, coalesce(trim(w.name, ' '), 'Unknown') AS warehouse_name
FROM order_milestones m
LEFT JOIN open_shipments s USING (order_id)
LEFT JOIN current_lookups w ON w.entity = 'warehouses' AND w.entity_id = s.warehouse_id
WHERE pending_at IS NOT NULL
