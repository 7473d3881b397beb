WITH compared AS (
    SELECT order_id, o.order_id IS NULL AS unknown,
        coalesce(CASE WHEN trim(o.status, ' ') = 'CANCELLED' THEN 0 ELSE total_amount END, 0)::DECIMAL(18, 2)
            AS due_amount,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid_amount, count(payment_id) AS payments
    FROM open_orders o
    FULL JOIN (SELECT * FROM open_payments WHERE trim(status, ' ') = 'SUCCESS') USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (unknown), (paid_amount - due_amount)::DECIMAL(28, 2) AS difference,
    CASE WHEN unknown THEN 'no_order' WHEN difference > 0.10 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM compared
WHERE unknown OR abs(paid_amount - due_amount) > 0.10
