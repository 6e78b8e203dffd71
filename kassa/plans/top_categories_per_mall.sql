-- top_categories_per_mall: reference answer in DuckDB SQL over the raw tables
SELECT mall, rank, category, revenue FROM (
 SELECT mall, CAST(row_number() OVER (PARTITION BY mall ORDER BY revenue DESC, category ASC NULLS LAST) AS INT) AS rank, category, revenue FROM (
  SELECT (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, category, CAST(sum((CAST(price AS DECIMAL(18,2)) * quantity)) AS DECIMAL(38,2)) AS revenue FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)
  WHERE (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) IS NOT NULL GROUP BY ALL HAVING sum((CAST(price AS DECIMAL(18,2)) * quantity)) IS NOT NULL)) WHERE rank <= 3
