WITH starts AS (
    SELECT payment_id, min(extracted_at) AS started_at FROM shop_payments WHERE trim(status, ' ') = 'SUCCESS' GROUP BY 1
), waits AS (
    SELECT payment_id, (
        SELECT date_sub('second', started_at, min(extracted_at)) / 3600 FROM shop_payments
        WHERE payment_id = starts.payment_id AND trim(status, ' ') IN ('REFUNDED') AND extracted_at > started_at
    ) AS waited
    FROM starts
), grouped AS (
    SELECT trim(payment_method, ' ') AS payment_method, count(*) AS started, count(waited) AS finished,
        list_sort(list(waited) FILTER (waited IS NOT NULL)) AS hours
    FROM waits
    JOIN open_payments USING (payment_id)
    GROUP BY 1
)
SELECT payment_method, started, finished, list_avg(hours) AS avg_hours,
    hours[(finished + 1) // 2] AS median_hours, hours[(9 * finished + 9) // 10] AS p90_hours
FROM grouped
