SELECT model, column_name, count(c.model) AS rows_checked, count(c.model) - count(c.value) AS failures,
    CASE failures WHEN 0 THEN 'pass' ELSE 'error' END AS status
FROM required_columns
LEFT JOIN shop_cells c USING (model, column_name)
GROUP BY model, column_name
