-- shopping_fact_backfill: reference answer in DuckDB SQL over the raw tables
SELECT invoice_no, customer_id, gender, age, category, quantity, p AS price, payment_method, d AS invoice_date, shopping_mall,
       CAST(NULL AS BIGINT) AS batch_id, CAST(p * quantity AS DECIMAL(18,2)) AS total, dayname(d) AS day_of_week
FROM (SELECT *, (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS d, CAST(CASE WHEN NOT isnan(price) THEN price END AS DECIMAL(18,2)) AS p FROM shopping_rows)
