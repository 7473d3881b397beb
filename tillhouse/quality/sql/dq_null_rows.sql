SELECT model, column_name, id, count(*) AS n_records
FROM required_columns
JOIN shop_cells USING (model, column_name)
WHERE value IS NULL
GROUP BY ALL
