, dated AS (
  SELECT fdc_id, gtin_upc,
         coalesce(CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(modified_date, '%Y-%m-%d') END,
                  CASE WHEN regexp_full_match(modified_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(modified_date, '%m/%d/%Y') END) AS day
  FROM branded_food WHERE trim(gtin_upc) <> '')
, pairs AS (
  SELECT n.fdc_id AS new_id, year(n.day) AS year, n.day, max_by(o.fdc_id, (o.day, o.fdc_id)) AS old_id
  FROM (SELECT row_number() OVER () AS r, * FROM dated) n JOIN dated o ON o.gtin_upc = n.gtin_upc AND o.day < n.day
  GROUP BY n.r, n.fdc_id, n.day)
, long AS (UNPIVOT measure_pivot ON calories, protein, carbohydrates, fats, sugars, fiber INTO NAME measure VALUE amount)
, changes AS (
  SELECT year, n.measure, CASE WHEN abs(n.amount - o.amount) <= 0.000001 THEN 0 ELSE n.amount - o.amount END AS change
  FROM pairs JOIN long n ON n.fdc_id = new_id JOIN long o ON o.fdc_id = old_id AND o.measure = n.measure
  WHERE greatest(n.amount, o.amount) <= CASE n.measure WHEN 'calories' THEN 1000 ELSE 100 END)
SELECT CAST(year AS integer) AS year, measure, count(*) AS n_compared, count(*) FILTER (change > 0) AS n_raised,
       count(*) FILTER (change < 0) AS n_lowered, avg(change) AS mean_change
FROM changes GROUP BY ALL
