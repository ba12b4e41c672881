, group_counts AS (
  SELECT category_groups_num, category_groups, count(*) AS n FROM curated GROUP BY ALL
),
group_pct AS (
  SELECT *, CAST(100 AS DOUBLE) * n / CAST(sum(n) OVER () AS DOUBLE) AS percent FROM group_counts
)
SELECT category_groups_num, category_groups, n, percent,
       category_groups || ' - ' ||
       regexp_replace(regexp_replace(CAST(CAST(round_even(percent, 2) AS DECIMAL(38, 2)) AS VARCHAR),
                                     '(\.\d*?)0+$', '\1'), '\.$', '') || '%' AS label
FROM group_pct
