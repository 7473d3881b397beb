WITH daily AS (
    SELECT payment_date::DATE AS full_date, trim(payment_method, ' ') AS payment_method,
        count(*) AS n, count(amount) AS priced, sum(amount) AS gross, max(amount) AS highest, min(amount) AS lowest,
        count(*) FILTER (trim(status, ' ') = 'SUCCESS') AS success_count,
        count(*) FILTER (trim(status, ' ') = 'FAILED') AS failure_count,
        count(*) FILTER (trim(status, ' ') = 'REFUNDED') AS refund_count,
        coalesce(sum(amount) FILTER (trim(status, ' ') = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount,
        coalesce(sum(amount) FILTER (trim(status, ' ') = 'FAILED'), 0)::DECIMAL(28, 2) AS failed_amount,
        coalesce(sum(amount) FILTER (trim(status, ' ') = 'REFUNDED'), 0)::DECIMAL(28, 2) AS refund_amount
    FROM open_payments
    GROUP BY ALL
)
SELECT date_id, full_date, year, quarter, month, day_of_month, is_weekend, payment_method, n AS total_transactions,
    gross::DECIMAL(28, 2) AS gross_amount, (success_amount - refund_amount)::DECIMAL(28, 2) AS net_amount,
    (sign(gross) * (((abs(gross) * 200)::HUGEINT + priced) // (2 * priced)) * 0.01)::DECIMAL(18, 2)
        AS avg_transaction_amount,
    highest::DECIMAL(18, 2) AS max_transaction_amount, lowest::DECIMAL(18, 2) AS min_transaction_amount,
    success_count, failure_count, refund_count, success_amount, failed_amount, refund_amount,
    (success_count * 20000 + n) // (2 * n) / 10000 AS success_rate,
    (failure_count * 20000 + n) // (2 * n) / 10000 AS failure_rate,
    (refund_count * 20000 + n) // (2 * n) / 10000 AS refund_rate
FROM daily
JOIN calendar_days USING (full_date)
