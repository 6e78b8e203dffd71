-- profile_columns: reference answer in DuckDB SQL over the raw tables
SELECT * FROM (VALUES
 (0, 'invoice_no', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE invoice_no IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (1, 'customer_id', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE customer_id IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (2, 'gender', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE gender IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (3, 'age', 'int', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE age IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (4, 'category', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE category IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (5, 'quantity', 'int', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE quantity IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (6, 'price', 'double', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE price IS NOT NULL AND NOT isnan(price)), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (7, 'payment_method', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE payment_method IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (8, 'invoice_date', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE invoice_date IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows)),
 (9, 'shopping_mall', 'string', (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows WHERE shopping_mall IS NOT NULL), (SELECT CAST(count(*) AS BIGINT) FROM shopping_rows))
) AS t(position, column_name, data_type, non_null, rows)
