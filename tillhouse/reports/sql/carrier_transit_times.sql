WITH starts AS (
    SELECT shipment_id, min(extracted_at) AS started_at FROM shop_shipments WHERE trim(status, ' ') = 'IN_TRANSIT' GROUP BY 1
), waits AS (
    SELECT shipment_id, (
        SELECT date_sub('second', started_at, min(extracted_at)) / 3600 FROM shop_shipments
        WHERE shipment_id = starts.shipment_id AND trim(status, ' ') IN ('DELIVERED') AND extracted_at > started_at
    ) AS waited
    FROM starts
), grouped AS (
    SELECT trim(carrier, ' ') AS carrier, count(*) AS started, count(waited) AS finished,
        list_sort(list(waited) FILTER (waited IS NOT NULL)) AS hours
    FROM waits
    JOIN open_shipments USING (shipment_id)
    GROUP BY 1
)
SELECT carrier, started, finished, list_avg(hours) AS avg_hours,
    hours[(finished + 1) // 2] AS median_hours, hours[(9 * finished + 9) // 10] AS p90_hours
FROM grouped
