-- cumulative_sales_by_date: reference answer in DuckDB SQL over the raw tables
SELECT sale_date, receipts, revenue, CAST(sum(revenue) OVER (ORDER BY sale_date) AS DECIMAL(38,2)) AS cumulative_revenue FROM (
SELECT sale_date, count(*) AS receipts, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS sale_date, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) WHERE sale_date IS NOT NULL GROUP BY ALL)
