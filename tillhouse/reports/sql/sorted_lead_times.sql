SELECT period, list(hours ORDER BY hours) AS hours
FROM (
    SELECT unnest([strftime(pending_at, '%Y-%m'), 'all']) AS period,
        (epoch_us(delivered_at) - epoch_us(pending_at)) / 3600e6 AS hours
    FROM order_milestones
    WHERE pending_at IS NOT NULL AND delivered_at IS NOT NULL
)
GROUP BY period
