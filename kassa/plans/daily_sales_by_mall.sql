-- daily_sales_by_mall: reference answer in DuckDB SQL over the raw tables
SELECT sale_date, mall, count(*) AS receipts, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM (SELECT (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS sale_date, (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, quantity, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows))
WHERE sale_date IS NOT NULL GROUP BY ALL
