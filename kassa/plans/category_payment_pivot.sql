-- category_payment_pivot: reference answer in DuckDB SQL over the raw tables
SELECT category,
  CAST(coalesce(sum(rev) FILTER (WHERE pm = 'cash'), 0) AS DECIMAL(38,2)) AS cash,
  CAST(coalesce(sum(rev) FILTER (WHERE pm = 'credit card'), 0) AS DECIMAL(38,2)) AS credit_card,
  CAST(coalesce(sum(rev) FILTER (WHERE pm = 'debit card'), 0) AS DECIMAL(38,2)) AS debit_card,
  CAST(coalesce(sum(rev) FILTER (WHERE pm IS NULL OR pm NOT IN ('cash', 'credit card', 'debit card')), 0) AS DECIMAL(38,2)) AS other
FROM (SELECT category, lower(trim(payment_method)) AS pm, (CAST(price AS DECIMAL(18,2)) * quantity) AS rev FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows)) GROUP BY category
