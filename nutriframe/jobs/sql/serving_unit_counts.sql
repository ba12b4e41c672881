SELECT serving_size_unit, count(*) AS n_products FROM curated GROUP BY serving_size_unit
