, dated AS (
  SELECT fdc_id, gtin_upc,
         CAST(coalesce(CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(modified_date, '%Y-%m-%d') END,
                       CASE WHEN regexp_full_match(modified_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(modified_date, '%m/%d/%Y') END) AS date) AS modified_date
  FROM branded_food WHERE trim(gtin_upc) <> '')
SELECT n.fdc_id, n.gtin_upc, n.modified_date,
       max_by(o.fdc_id, (o.modified_date, o.fdc_id)) AS replaces_fdc_id, max(o.modified_date) AS replaced_date,
       CAST(count(DISTINCT o.modified_date) AS integer) AS revision_no,
       NOT EXISTS (SELECT 1 FROM dated l WHERE l.gtin_upc = n.gtin_upc AND l.modified_date > n.modified_date) AS is_latest
FROM dated n JOIN dated o ON o.gtin_upc = n.gtin_upc AND o.modified_date < n.modified_date
GROUP BY n.fdc_id, n.gtin_upc, n.modified_date
