-- monthly_sales_trend: reference answer in DuckDB SQL over the raw tables
WITH m AS (SELECT date_trunc('month', sale_date) AS m, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS sale_date, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) WHERE sale_date IS NOT NULL GROUP BY ALL),
     s AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM m),
     f AS (SELECT s.m, coalesce(m.revenue, CAST(0 AS DECIMAL(38,2))) AS revenue FROM s LEFT JOIN m ON s.m = m.m)
SELECT strftime(a.m, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM f a LEFT JOIN f b ON b.m = a.m - INTERVAL 1 MONTH
