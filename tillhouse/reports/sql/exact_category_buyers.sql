SELECT category_name, period, count(*) AS lines, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest([strftime(month_start, '%Y-%m'), strftime(month_start, '%Y'), 'all']) AS period FROM sold_lines)
GROUP BY ALL
