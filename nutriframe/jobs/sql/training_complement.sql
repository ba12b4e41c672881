SELECT CAST(f.k AS INTEGER) AS fold, z.fdc_id
FROM nonzero_folds z CROSS JOIN (SELECT unnest(range(0, 5)) AS k) f
WHERE z.fold <> f.k
