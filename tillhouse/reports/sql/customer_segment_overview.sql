SELECT level, rfm_segment, loyalty_tier, count(*) AS customers, sum(frequency)::BIGINT AS orders,
    sum(monetary)::DECIMAL(28, 2) AS monetary, avg(recency) AS avg_recency,
    count(*) / (SELECT count(*) FROM mart_customer_rfm) AS customer_share
FROM (
    SELECT 'segment_tier' AS level, rfm_segment, loyalty_tier, frequency, monetary, recency FROM mart_customer_rfm
    UNION ALL SELECT 'segment', rfm_segment, NULL, frequency, monetary, recency FROM mart_customer_rfm
    UNION ALL SELECT 'tier', NULL, loyalty_tier, frequency, monetary, recency FROM mart_customer_rfm
    UNION ALL SELECT 'all', NULL, NULL, frequency, monetary, recency FROM mart_customer_rfm
)
GROUP BY level, rfm_segment, loyalty_tier
