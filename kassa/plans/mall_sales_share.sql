-- mall_sales_share: reference answer in DuckDB SQL over the raw tables
SELECT mall, revenue, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share FROM (
SELECT (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, CAST(coalesce(sum((CAST(price AS DECIMAL(18,2)) * quantity)), 0) AS DECIMAL(38,2)) AS revenue FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows) GROUP BY ALL)
