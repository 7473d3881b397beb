WITH rules AS (
    SELECT model, unnest(['allowed', 'not_allowed', 'required']) AS gaps
    FROM unnest(['orders', 'payments', 'shipments', 'returns', 'customers', 'products']) models(model)
)
SELECT model, gaps, count(id) AS ranges,
    count(*) FILTER (
        valid_from >= valid_to
        OR CASE gaps WHEN 'allowed' THEN valid_to > next_start WHEN 'not_allowed' THEN valid_to != next_start
            ELSE valid_to >= next_start END
    ) AS failures
FROM rules
LEFT JOIN validity_ranges USING (model)
GROUP BY model, gaps
