-- count_nulls: reference answer in DuckDB SQL over the raw tables
SELECT * FROM (VALUES
 (0, 'invoice_no', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE invoice_no IS NULL)),
 (1, 'customer_id', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE customer_id IS NULL)),
 (2, 'gender', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE gender IS NULL)),
 (3, 'age', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE age IS NULL)),
 (4, 'category', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE category IS NULL)),
 (5, 'quantity', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE quantity IS NULL)),
 (6, 'price', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE price IS NULL OR isnan(price))),
 (7, 'payment_method', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE payment_method IS NULL)),
 (8, 'invoice_date', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE invoice_date IS NULL)),
 (9, 'shopping_mall', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE shopping_mall IS NULL))
) AS t(position, column_name, null_count)
