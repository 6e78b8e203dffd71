-- age_band_sales: reference answer in DuckDB SQL over the raw tables
SELECT age_band, count(DISTINCT customer_id) AS customers, count(*) AS receipts, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(rev) AS DOUBLE) / count(rev) AS avg_receipt
FROM (SELECT customer_id, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev,
        CASE WHEN age IS NULL THEN NULL WHEN age < 1 OR age > 120 THEN 'invalid'
             ELSE CAST(CAST(floor(age / 10) * 10 AS INT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS INT) AS VARCHAR) END AS age_band
      FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) GROUP BY ALL
