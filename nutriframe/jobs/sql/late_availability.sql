, dated AS (
  SELECT brand_owner, available_date AS raw,
         CAST(coalesce(CASE WHEN regexp_full_match(available_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(available_date, '%Y-%m-%d') END,
                       CASE WHEN regexp_full_match(available_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(available_date, '%m/%d/%Y') END) AS date) AS a,
         CAST(coalesce(CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(modified_date, '%Y-%m-%d') END,
                       CASE WHEN regexp_full_match(modified_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(modified_date, '%m/%d/%Y') END) AS date) AS m
  FROM branded_food)
SELECT brand_owner, count(*) AS n_products,
       count(*) FILTER (WHERE a < m) AS n_late,
       count(*) FILTER (WHERE a IS NOT NULL AND contains(raw, '/')) AS n_slashed,
       count(*) FILTER (WHERE a < m OR (a IS NOT NULL AND contains(raw, '/'))) AS n_flagged,
       count(*) FILTER (WHERE a IS NULL OR m IS NULL) AS n_unknown
FROM dated GROUP BY brand_owner
