SELECT model, column_name, value, count(*) AS n_records
FROM (VALUES
    ('orders', 'status', ['PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED']),
    ('payments', 'payment_method', ['CREDIT_CARD', 'PAYPAL', 'BANK_TRANSFER', 'COD']),
    ('payments', 'status', ['SUCCESS', 'FAILED', 'REFUNDED']),
    ('shipments', 'carrier', ['FedEx', 'UPS', 'DHL', 'USPS']),
    ('shipments', 'status', ['IN_TRANSIT', 'DELIVERED']),
    ('returns', 'reason', ['DEFECTIVE', 'WRONG_ITEM', 'NOT_AS_EXPECTED', 'CHANGED_MIND']),
    ('returns', 'status', ['PENDING', 'APPROVED', 'REJECTED']),
    ('customers', 'loyalty_tier', ['Bronze', 'Silver', 'Gold', 'Platinum'])
) codes(model, column_name, accepted)
JOIN shop_cells USING (model, column_name)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
