SELECT * FROM one_percent
