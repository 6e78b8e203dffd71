-- repeat_customer_rate: reference answer in DuckDB SQL over the raw tables
SELECT mall, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT (CASE WHEN trim(shopping_mall) <> '' THEN lower(trim(shopping_mall)) END) AS mall, customer_id, count(*) AS n FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows) WHERE customer_id IS NOT NULL GROUP BY ALL) GROUP BY mall
