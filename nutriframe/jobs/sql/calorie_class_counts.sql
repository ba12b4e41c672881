SELECT calories_category, count(*) AS n FROM curated GROUP BY calories_category
