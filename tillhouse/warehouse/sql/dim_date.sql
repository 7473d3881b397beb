SELECT * RENAME (full_date AS date) FROM calendar_days
