WITH starts AS (
    SELECT return_id, min(extracted_at) AS started_at FROM shop_returns WHERE trim(status, ' ') = 'PENDING' GROUP BY 1
), waits AS (
    SELECT return_id, (
        SELECT date_sub('second', started_at, min(extracted_at)) / 3600 FROM shop_returns
        WHERE return_id = starts.return_id AND trim(status, ' ') IN ('APPROVED', 'REJECTED') AND extracted_at > started_at
    ) AS waited
    FROM starts
), grouped AS (
    SELECT trim(reason, ' ') AS return_reason, count(*) AS started, count(waited) AS finished,
        list_sort(list(waited) FILTER (waited IS NOT NULL)) AS hours
    FROM waits
    JOIN open_returns USING (return_id)
    GROUP BY 1
)
SELECT return_reason, started, finished, list_avg(hours) AS avg_hours,
    hours[(finished + 1) // 2] AS median_hours, hours[(9 * finished + 9) // 10] AS p90_hours
FROM grouped
