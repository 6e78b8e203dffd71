-- category_sales_by_gender: reference answer in DuckDB SQL over the raw tables
SELECT category, g AS gender, count(*) AS receipts, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM (SELECT category, CASE WHEN trim(gender) <> '' THEN lower(trim(gender)) END AS g, quantity, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) GROUP BY ALL
