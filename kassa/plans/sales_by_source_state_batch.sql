-- sales_by_source_state_batch: reference answer in DuckDB SQL over the raw tables
SELECT c.source, c.state, CAST(sum(o.amount) AS DECIMAL(38,18)) AS total_sum_amount
FROM (SELECT (CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38,18))) AS BIGINT) END) AS k, (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(28,6)) END) AS amount FROM order_rows) o
JOIN customer_rows c ON o.k = c.id GROUP BY c.source, c.state
