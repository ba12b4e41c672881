, z_stats AS (
  SELECT f.k AS fold, avg(p.protein) AS m1, stddev_samp(p.protein) AS s1, avg(p.fats) AS m2, stddev_samp(p.fats) AS s2,
         avg(p.carbohydrates) AS m3, stddev_samp(p.carbohydrates) AS s3, avg(p.sugars) AS m4,
         stddev_samp(p.sugars) AS s4, avg(p.fiber) AS m5, stddev_samp(p.fiber) AS s5
  FROM knn_points p CROSS JOIN (SELECT unnest(range(0, 5)) AS k) f
  WHERE p.fold <> f.k GROUP BY f.k
)
SELECT CAST(z.fold AS INTEGER) AS fold, p.fdc_id,
       CASE WHEN z.s1 > 0 THEN (p.protein - z.m1) / z.s1 END AS z_protein,
       CASE WHEN z.s2 > 0 THEN (p.fats - z.m2) / z.s2 END AS z_fats,
       CASE WHEN z.s3 > 0 THEN (p.carbohydrates - z.m3) / z.s3 END AS z_carbohydrates,
       CASE WHEN z.s4 > 0 THEN (p.sugars - z.m4) / z.s4 END AS z_sugars,
       CASE WHEN z.s5 > 0 THEN (p.fiber - z.m5) / z.s5 END AS z_fiber
FROM knn_points p CROSS JOIN z_stats z
