-- repeated_customer_ids: reference answer in DuckDB SQL over the raw tables
SELECT r.id, count(*) AS rows, max(v.distinct_rows) AS distinct_rows, count(DISTINCT source) AS sources, count(DISTINCT state) AS states,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM customer_rows r JOIN (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customer_rows) GROUP BY id) v ON r.id = v.id
GROUP BY r.id HAVING count(*) > 1
