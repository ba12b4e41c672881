, sq_means AS (
  SELECT a.fdc_id, a.g AS ga, b.g AS gb,
         sum(abs(a.protein - b.protein) + abs(a.fats - b.fats)
             + abs(a.carbohydrates - b.carbohydrates)) AS total
  FROM sil_points a JOIN sil_points b ON a.fdc_id <> b.fdc_id
  GROUP BY a.fdc_id, a.g, b.g
),
sq_rows AS (
  SELECT p.fdc_id,
         (SELECT m.total / (s.n - 1) FROM sq_means m JOIN sil_group_sizes s ON s.g = m.ga
          WHERE m.fdc_id = p.fdc_id AND m.gb = p.g) AS a,
         (SELECT min(m.total / s.n) FROM sq_means m JOIN sil_group_sizes s ON s.g = m.gb
          WHERE m.fdc_id = p.fdc_id AND m.gb <> p.g) AS b,
         (SELECT n FROM sil_group_sizes s WHERE s.g = p.g) AS n_own
  FROM sil_points p
)
SELECT count(*) AS n_rows, (SELECT count(*) FROM sil_group_sizes) AS n_groups,
       avg(CASE WHEN n_own <= 1 OR b IS NULL THEN 0 WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM sq_rows
