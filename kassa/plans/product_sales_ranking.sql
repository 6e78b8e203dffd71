-- product_sales_ranking: reference answer in DuckDB SQL over the raw tables
SELECT product_id, orders, units, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INT) AS rank FROM (
  SELECT (CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INT) END) AS product_id, count(*) AS orders, CAST(sum((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INT) END)) AS BIGINT) AS units,
         CAST(coalesce(sum((CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END)), 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM order_rows) WHERE (CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INT) END) IS NOT NULL GROUP BY 1)
