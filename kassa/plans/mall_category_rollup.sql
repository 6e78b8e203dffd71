-- mall_category_rollup: reference answer in DuckDB SQL over the raw tables
SELECT CAST(CASE grouping(mall, category) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level, mall, category,
       count(*) AS receipts, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM (SELECT (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, category, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) GROUP BY ROLLUP (mall, category)
