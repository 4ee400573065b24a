SELECT * FROM all_days
