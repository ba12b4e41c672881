SELECT * FROM measure_pivot
