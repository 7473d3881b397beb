SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
    month(d)::INT AS month, day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week,
    dayofyear(d)::INT AS day_of_year, (dayname(d) IN ('Saturday', 'Sunday'))::INT AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY) days(d)
