-- top_customers_by_spend: reference answer in DuckDB SQL over the raw tables
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INT) AS rank, customer_id, receipts, revenue FROM (
SELECT customer_id, count(*) AS receipts, CAST(sum((CAST(price AS DECIMAL(18,2)) * quantity)) AS DECIMAL(38,2)) AS revenue FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum((CAST(price AS DECIMAL(18,2)) * quantity)) IS NOT NULL)
ORDER BY revenue DESC, customer_id LIMIT 10
