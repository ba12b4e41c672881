, hist_vals AS (
  SELECT 'protein' AS nutrient, protein AS v FROM curated WHERE protein > 0
  UNION ALL SELECT 'carbohydrates', carbohydrates FROM curated WHERE carbohydrates > 0
  UNION ALL SELECT 'fats', fats FROM curated WHERE fats > 0
  UNION ALL SELECT 'sugars', sugars FROM curated WHERE sugars > 0
  UNION ALL SELECT 'fiber', fiber FROM curated WHERE fiber > 0
),
edge_span AS (SELECT max(edge_index) AS m, min(edge) AS e0 FROM protein_edges),
hist_binned AS (
  SELECT v.nutrient,
         CASE WHEN v.v < s.e0 THEN 0
              WHEN (SELECT count(*) FROM protein_edges e WHERE e.edge < v.v) = 0 THEN 1
              ELSE (SELECT count(*) FROM protein_edges e WHERE e.edge < v.v) END AS bin
  FROM hist_vals v CROSS JOIN edge_span s
),
hist_counts AS (SELECT nutrient, CAST(bin AS INTEGER) AS bin, count(*) AS n FROM hist_binned GROUP BY ALL),
hist_grid AS (
  SELECT t.nutrient, CAST(b AS INTEGER) AS bin
  FROM (VALUES ('protein'), ('carbohydrates'), ('fats'), ('sugars'), ('fiber')) t(nutrient)
  CROSS JOIN (SELECT unnest(range(1, m + 1)) AS b FROM edge_span)
),
hist_all AS (
  SELECT g.nutrient, g.bin, coalesce(c.n, 0) AS n
  FROM hist_grid g LEFT JOIN hist_counts c ON g.nutrient = c.nutrient AND g.bin = c.bin
  UNION ALL
  SELECT c.nutrient, c.bin, c.n FROM hist_counts c CROSS JOIN edge_span s WHERE c.bin = 0 OR c.bin > s.m
)
SELECT a.nutrient, a.bin, lo.edge AS lower, hi.edge AS upper, a.n
FROM hist_all a
LEFT JOIN protein_edges lo ON lo.edge_index = a.bin - 1
LEFT JOIN protein_edges hi ON hi.edge_index = a.bin
