SELECT * FROM load_outcomes
