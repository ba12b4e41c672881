-- Shared stages of the curation, as common table expressions over the release tables.
measures(measure, nutrient_name, pos) AS (
  VALUES ('calories', 'Energy', 1), ('protein', 'Protein', 2),
         ('carbohydrates', 'Carbohydrate, by difference', 3), ('fats', 'Total lipid (fat)', 4),
         ('sugars', 'Total Sugars', 5), ('fiber', 'Fiber, total dietary', 6)
),
measure_ids AS (
  SELECT m.measure, m.nutrient_name, min(n.id) AS nutrient_id, count(*) AS n_ids
  FROM measures m JOIN nutrient n ON n.name = m.nutrient_name
  GROUP BY m.measure, m.nutrient_name
),
pair_means AS (
  SELECT fn.fdc_id, fn.nutrient_id, count(*) AS n_rows, count(DISTINCT fn.id) AS n_ids,
         CASE WHEN count(*) FILTER (WHERE fn.amount IS NULL) > 0 THEN NULL ELSE avg(fn.amount) END AS mean_amount
  FROM food_nutrient fn GROUP BY fn.fdc_id, fn.nutrient_id
),
measure_pivot AS (
  SELECT p.fdc_id,
         max(p.mean_amount) FILTER (WHERE i.measure = 'calories') AS calories,
         max(p.mean_amount) FILTER (WHERE i.measure = 'protein') AS protein,
         max(p.mean_amount) FILTER (WHERE i.measure = 'carbohydrates') AS carbohydrates,
         max(p.mean_amount) FILTER (WHERE i.measure = 'fats') AS fats,
         max(p.mean_amount) FILTER (WHERE i.measure = 'sugars') AS sugars,
         max(p.mean_amount) FILTER (WHERE i.measure = 'fiber') AS fiber
  FROM pair_means p JOIN measure_ids i ON p.nutrient_id = i.nutrient_id
  GROUP BY p.fdc_id
),
priced AS (
  SELECT b.*, p.calories, p.protein, p.carbohydrates, p.fats, p.sugars, p.fiber
  FROM branded_food b JOIN measure_pivot p ON b.fdc_id = p.fdc_id
  WHERE p.calories IS NOT NULL
),
calorie_median AS (SELECT count(*) AS n_products, median(calories) AS median_calories FROM priced),
classified AS (
  SELECT c.*, CASE WHEN c.calories <= m.median_calories THEN 'LOW' ELSE 'HIGH' END AS calories_category
  FROM priced c CROSS JOIN calorie_median m
),
group_lookup AS (
  SELECT cm.branded_food_category, cm.category_groups_num, fg.category_groups
  FROM category_map cm JOIN food_groups fg ON cm.category_groups_num = fg.category_groups_num
  WHERE fg.category_groups IS NOT NULL
),
grouped AS (
  SELECT c.*, l.category_groups_num, l.category_groups
  FROM classified c JOIN group_lookup l ON c.branded_food_category = l.branded_food_category
),
filled AS (
  SELECT * REPLACE (coalesce(protein, 0) AS protein, coalesce(carbohydrates, 0) AS carbohydrates,
                    coalesce(fats, 0) AS fats, coalesce(sugars, 0) AS sugars, coalesce(fiber, 0) AS fiber)
  FROM grouped
),
kept AS (
  SELECT * FROM filled
  WHERE calories <= 1000 AND protein <= 100 AND carbohydrates <= 100 AND fats <= 100
    AND sugars <= 100 AND fiber <= 100
),
branded_desc AS (
  SELECT fdc_id, description, publication_date FROM food WHERE data_type = 'branded_food'
),
curated AS (
  SELECT k.fdc_id, k.brand_owner, coalesce(k.brand_name, '') AS brand_name,
         coalesce(k.subbrand_name, '') AS subbrand_name, k.gtin_upc,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(k.ingredients, ''),
           'INGREDIENTS*: ', '', 'gi'), 'INGREDIENTS: ', '', 'gi'), 'INGREDIENT: ', '', 'gi'),
           'MADE FROM: ', '', 'gi') AS ingredients,
         coalesce(k.serving_size, 0) AS serving_size, k.serving_size_unit, k.branded_food_category,
         d.description, d.publication_date, k.modified_date, k.available_date, k.market_country,
         k.discontinued_date, k.category_groups_num, k.category_groups, k.calories, k.calories_category,
         k.protein, greatest(k.carbohydrates, k.sugars, k.fiber) AS carbohydrates, k.fats, k.sugars, k.fiber,
         k.carbohydrates AS carbohydrates_before
  FROM kept k LEFT JOIN branded_desc d ON k.fdc_id = d.fdc_id
),
model_rows AS (
  SELECT fdc_id, publication_date, coalesce(modified_date, '') AS modified_date,
         coalesce(available_date, '') AS available_date, coalesce(market_country, '') AS market_country,
         coalesce(discontinued_date, '') AS discontinued_date, category_groups_num, category_groups,
         calories, calories_category, protein, carbohydrates, fats, sugars, fiber
  FROM curated WHERE publication_date IS NOT NULL
),
model_table AS (
  SELECT * FROM model_rows
  WHERE publication_date <> 'NA' AND modified_date <> 'NA' AND available_date <> 'NA'
    AND market_country <> 'NA' AND discontinued_date <> 'NA' AND category_groups <> 'NA'
    AND calories_category <> 'NA'
),
nonzero AS (
  SELECT fdc_id, protein, carbohydrates, fats, sugars, fiber, calories, calories_category,
         category_groups_num, branded_food_category
  FROM curated
  WHERE protein <> 0 AND carbohydrates <> 0 AND fats <> 0 AND sugars <> 0 AND fiber <> 0
)
,
drawn AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(fdc_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM curated
),
sample_ranked AS (
  SELECT *, row_number() OVER (ORDER BY h, fdc_id) AS rk, count(*) OVER () AS n_all FROM drawn
),
one_percent AS (
  SELECT fdc_id, carbohydrates, fats, protein, sugars, fiber, calories_category, category_groups
  FROM sample_ranked WHERE rk <= floor(n_all / 100)
),
protein_range AS (SELECT min(protein) AS lo, max(protein) AS hi FROM curated),
raw_cell AS (
  SELECT lo, hi,
         CASE WHEN hi = lo THEN (CASE WHEN abs(lo) / 10 = 0 THEN 1.0 ELSE abs(lo) / 10 END)
              ELSE (hi - lo) / 10 END AS c
  FROM protein_range
),
unit1 AS (SELECT *, pow(10, floor(log10(c))) AS u FROM raw_cell),
step1 AS (SELECT *, CASE WHEN 2 * u - c < 1.5 * (c - u) THEN 2 * u ELSE u END AS st FROM unit1),
step2 AS (SELECT * REPLACE (CASE WHEN 5 * u - c < 2.75 * (c - st) THEN 5 * u ELSE st END AS st) FROM step1),
step3 AS (SELECT * REPLACE (CASE WHEN 10 * u - c < 1.5 * (c - st) THEN 10 * u ELSE st END AS st) FROM step2),
protein_edges AS (
  SELECT CAST(i AS INTEGER) AS edge_index, floor(lo / st) * st + i * st AS edge
  FROM (SELECT *, unnest(range(0, CAST(ceil(hi / st) - floor(lo / st) + 1 AS BIGINT))) AS i FROM step3)
),
nonzero_folds AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(fdc_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
  FROM nonzero
)
,
knn_points AS (
  SELECT fdc_id, fold, calories_category AS label, protein, fats, carbohydrates, sugars, fiber FROM nonzero_folds
),
knn_pairs AS (
  SELECT 3 AS feature_set, q.fdc_id, t.fdc_id AS neighbor_fdc_id,
         sqrt((q.protein - t.protein) * (q.protein - t.protein) + (q.fats - t.fats) * (q.fats - t.fats)
              + (q.carbohydrates - t.carbohydrates) * (q.carbohydrates - t.carbohydrates)) AS distance,
         t.label AS neighbor_label
  FROM knn_points q JOIN knn_points t ON q.fold <> t.fold
  UNION ALL
  SELECT 5, q.fdc_id, t.fdc_id,
         sqrt((q.protein - t.protein) * (q.protein - t.protein) + (q.fats - t.fats) * (q.fats - t.fats)
              + (q.carbohydrates - t.carbohydrates) * (q.carbohydrates - t.carbohydrates)
              + (q.sugars - t.sugars) * (q.sugars - t.sugars) + (q.fiber - t.fiber) * (q.fiber - t.fiber)),
         t.label
  FROM knn_points q JOIN knn_points t ON q.fold <> t.fold
),
knn_lists AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feature_set, fdc_id ORDER BY distance, neighbor_fdc_id) AS rank
    FROM knn_pairs)
  WHERE rank <= 25
),
knn_ks AS (SELECT unnest([5, 15, 25]) AS k),
knn_votes AS (
  SELECT l.feature_set, s.k, l.fdc_id, l.neighbor_label, count(*) AS v
  FROM knn_lists l JOIN knn_ks s ON l.rank <= s.k GROUP BY ALL
),
knn_best AS (
  SELECT *, row_number() OVER (PARTITION BY feature_set, k, fdc_id ORDER BY v DESC, neighbor_label) AS r
  FROM knn_votes
),
knn_predictions AS (
  SELECT CAST(g.feature_set AS INTEGER) AS feature_set, CAST(s.k AS INTEGER) AS k, p.fdc_id, p.fold,
         p.label AS actual, b.neighbor_label AS predicted
  FROM knn_points p CROSS JOIN (VALUES (3), (5)) g(feature_set) CROSS JOIN knn_ks s
  LEFT JOIN knn_best b ON b.feature_set = g.feature_set AND b.k = s.k AND b.fdc_id = p.fdc_id AND b.r = 1
)
,
g_rows AS (
  SELECT fdc_id, CAST(category_groups_num AS INTEGER) AS label, protein, fats, carbohydrates FROM model_table
),
nb_rows AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(fdc_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
  FROM g_rows WHERE protein >= 0 AND fats >= 0 AND carbohydrates >= 0
),
nb_smoothings AS (SELECT CAST(unnest([1, 2, 3]) AS DOUBLE) AS smoothing),
nb_fold_sums AS (
  SELECT z.k AS zfold, r.label, count(*) AS n_c, sum(r.protein) AS t1, sum(r.fats) AS t2, sum(r.carbohydrates) AS t3
  FROM nb_rows r CROSS JOIN (SELECT unnest([-1, 0, 1, 2, 3, 4]) AS k) z
  WHERE r.fold <> z.k
  GROUP BY z.k, r.label
),
nb_params AS (
  SELECT s.smoothing, c.zfold, c.label,
         ln(c.n_c + s.smoothing) - ln(sum(c.n_c) OVER w + count(*) OVER w * s.smoothing) AS log_prior,
         ln(c.t1 + s.smoothing) - ln(c.t1 + c.t2 + c.t3 + 3 * s.smoothing) AS th1,
         ln(c.t2 + s.smoothing) - ln(c.t1 + c.t2 + c.t3 + 3 * s.smoothing) AS th2,
         ln(c.t3 + s.smoothing) - ln(c.t1 + c.t2 + c.t3 + 3 * s.smoothing) AS th3
  FROM nb_fold_sums c CROSS JOIN nb_smoothings s
  WINDOW w AS (PARTITION BY c.zfold, s.smoothing)
),
nb_scores AS (
  SELECT p.smoothing, p.zfold, r.fdc_id, r.label, p.label AS cls,
         p.log_prior + r.protein * p.th1 + r.fats * p.th2 + r.carbohydrates * p.th3 AS score
  FROM nb_rows r JOIN nb_params p ON (p.zfold = -1 OR p.zfold = r.fold)
),
nb_pred AS (
  SELECT smoothing, zfold, fdc_id, label, cls AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY smoothing, zfold, fdc_id ORDER BY score DESC, cls) AS rn FROM nb_scores)
  WHERE rn = 1
),
nb_conf AS (SELECT smoothing, zfold, label, predicted, count(*) AS n FROM nb_pred GROUP BY ALL),
nb_class AS (
  SELECT t.smoothing, t.zfold, t.label AS c, sum(t.n) AS n_true,
         sum(CASE WHEN t.label = t.predicted THEN t.n ELSE 0 END) AS tp,
         (SELECT sum(q.n) FROM nb_conf q WHERE q.smoothing = t.smoothing AND q.zfold = t.zfold AND q.predicted = t.label) AS n_pred
  FROM nb_conf t GROUP BY t.smoothing, t.zfold, t.label
),
nb_f1 AS (
  SELECT smoothing, zfold,
         sum(n_true * CASE WHEN coalesce(n_pred, 0) = 0 OR tp = 0 THEN 0
                           ELSE 2 * (tp / n_pred) * (tp / n_true) / ((tp / n_pred) + (tp / n_true)) END) / sum(n_true) AS weighted_f1,
         sum(tp) / sum(n_true) AS accuracy
  FROM nb_class GROUP BY smoothing, zfold
)
,
sil_points AS (
  SELECT fdc_id, category_groups_num AS g, protein, fats, carbohydrates FROM model_table
),
sil_group_sizes AS (SELECT g, count(*) AS n FROM sil_points GROUP BY g)
