SELECT * FROM model_table
