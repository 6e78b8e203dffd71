-- rolling_7day_mall_sales: reference answer in DuckDB SQL over the raw tables
WITH d AS (SELECT mall, sale_date, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS sale_date, (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.mall, a.sale_date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM d a JOIN d b ON a.mall IS NOT DISTINCT FROM b.mall AND b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.mall, a.sale_date, a.revenue
