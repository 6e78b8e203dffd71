-- earliest_receipts: reference answer in DuckDB SQL over the raw tables
SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS LAST, invoice_no) - 1 AS INT) AS position,
       invoice_no, customer_id, gender, age, category, quantity, price, payment_method, d AS invoice_date, shopping_mall
FROM (SELECT *, (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS d FROM shopping_rows)
ORDER BY d ASC NULLS LAST, invoice_no LIMIT 10
