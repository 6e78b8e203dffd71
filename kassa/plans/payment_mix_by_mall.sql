-- payment_mix_by_mall: reference answer in DuckDB SQL over the raw tables
SELECT mall, payment_method, receipts, receipts / sum(receipts) OVER (PARTITION BY mall) AS share FROM (
SELECT (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, CASE WHEN trim(payment_method) <> '' THEN lower(trim(payment_method)) END AS payment_method, count(*) AS receipts
FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows) GROUP BY ALL)
