WITH contacts(model, column_name, value) AS (
    SELECT 'customers', 'email', nullif(trim(email, ' '), 'Unknown') FROM current_customers
    UNION ALL SELECT entity, 'email', trim(email, ' ') FROM current_lookups WHERE entity IN ('suppliers', 'employees')
    UNION ALL SELECT entity, 'phone', trim(phone, ' ') FROM current_lookups WHERE entity = 'suppliers'
)
SELECT *, count(*) AS n_records, CASE model WHEN 'customers' THEN 'warn' ELSE 'error' END AS severity
FROM contacts
WHERE value IS NOT NULL
GROUP BY model, column_name, value
HAVING count(*) > 1
