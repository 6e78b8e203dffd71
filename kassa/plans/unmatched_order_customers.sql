-- unmatched_order_customers: reference answer in DuckDB SQL over the raw tables
SELECT customer_id, count(*) AS orders, CAST(sum((CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END)) AS DECIMAL(38,2)) AS total_amount
FROM order_rows o WHERE NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.id = (CASE WHEN regexp_full_match(trim(o.customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(o.customer_id) AS DECIMAL(38,18))) AS BIGINT) END))
GROUP BY customer_id
