, box_vals AS (SELECT calories AS x, row_number() OVER (ORDER BY calories) AS r FROM curated),
box_n AS (SELECT count(*) AS n, floor((count(*) + 3) / 2) / 2 AS h FROM box_vals),
box_q AS (
  SELECT b.n,
         (SELECT avg(x) FROM box_vals WHERE r IN (floor(b.h), ceil(b.h))) AS lower_hinge,
         (SELECT avg(x) FROM box_vals WHERE r IN (floor((b.n + 1) / 2), ceil((b.n + 1) / 2))) AS median,
         (SELECT avg(x) FROM box_vals WHERE r IN (floor(b.n + 1 - b.h), ceil(b.n + 1 - b.h))) AS upper_hinge
  FROM box_n b
),
box_f AS (
  SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lf,
            upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS uf
  FROM box_q
)
SELECT n, (SELECT min(x) FROM box_vals WHERE x >= lf) AS lower_whisker, lower_hinge, median, upper_hinge,
       (SELECT max(x) FROM box_vals WHERE x <= uf) AS upper_whisker,
       (SELECT count(*) FROM box_vals WHERE x < lf) AS n_low_outliers,
       (SELECT count(*) FROM box_vals WHERE x > uf) AS n_high_outliers
FROM box_f
