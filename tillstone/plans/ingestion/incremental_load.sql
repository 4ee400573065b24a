SELECT * FROM load_totals
