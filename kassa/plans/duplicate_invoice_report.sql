-- duplicate_invoice_report: reference answer in DuckDB SQL over the raw tables
SELECT invoice_no, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT invoice_no, customer_id, gender, age, category, quantity, price, payment_method, invoice_date, shopping_mall, count(*) AS n
      FROM shopping_rows GROUP BY ALL) GROUP BY invoice_no HAVING sum(n) > 1
