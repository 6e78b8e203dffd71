-- order_file_profile: reference answer in DuckDB SQL over the raw tables
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id) = '') AS blanks,
       count(*) FILTER (WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND NOT (regexp_full_match(trim(order_id), '[+-]?[0-9]+'))) AS unparseable,
       count(DISTINCT order_id) AS distinct_values FROM order_rows
UNION ALL
SELECT 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS nulls,
       count(*) FILTER (WHERE created_at IS NOT NULL AND trim(created_at) = '') AS blanks,
       count(*) FILTER (WHERE created_at IS NOT NULL AND trim(created_at) <> '' AND NOT ((CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END) IS NOT NULL)) AS unparseable,
       count(DISTINCT created_at) AS distinct_values FROM order_rows
UNION ALL
SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS nulls,
       count(*) FILTER (WHERE discount IS NOT NULL AND trim(discount) = '') AS blanks,
       count(*) FILTER (WHERE discount IS NOT NULL AND trim(discount) <> '' AND NOT (regexp_full_match(trim(discount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS unparseable,
       count(DISTINCT discount) AS distinct_values FROM order_rows
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id) = '') AS blanks,
       count(*) FILTER (WHERE product_id IS NOT NULL AND trim(product_id) <> '' AND NOT (regexp_full_match(trim(product_id), '[+-]?[0-9]+'))) AS unparseable,
       count(DISTINCT product_id) AS distinct_values FROM order_rows
UNION ALL
SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS nulls,
       count(*) FILTER (WHERE quantity IS NOT NULL AND trim(quantity) = '') AS blanks,
       count(*) FILTER (WHERE quantity IS NOT NULL AND trim(quantity) <> '' AND NOT (regexp_full_match(trim(quantity), '[+-]?[0-9]+'))) AS unparseable,
       count(DISTINCT quantity) AS distinct_values FROM order_rows
UNION ALL
SELECT 'subtotal' AS column_name, count(*) FILTER (WHERE subtotal IS NULL) AS nulls,
       count(*) FILTER (WHERE subtotal IS NOT NULL AND trim(subtotal) = '') AS blanks,
       count(*) FILTER (WHERE subtotal IS NOT NULL AND trim(subtotal) <> '' AND NOT (regexp_full_match(trim(subtotal), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS unparseable,
       count(DISTINCT subtotal) AS distinct_values FROM order_rows
UNION ALL
SELECT 'tax' AS column_name, count(*) FILTER (WHERE tax IS NULL) AS nulls,
       count(*) FILTER (WHERE tax IS NOT NULL AND trim(tax) = '') AS blanks,
       count(*) FILTER (WHERE tax IS NOT NULL AND trim(tax) <> '' AND NOT (regexp_full_match(trim(tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS unparseable,
       count(DISTINCT tax) AS distinct_values FROM order_rows
UNION ALL
SELECT 'total' AS column_name, count(*) FILTER (WHERE total IS NULL) AS nulls,
       count(*) FILTER (WHERE total IS NOT NULL AND trim(total) = '') AS blanks,
       count(*) FILTER (WHERE total IS NOT NULL AND trim(total) <> '' AND NOT (regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS unparseable,
       count(DISTINCT total) AS distinct_values FROM order_rows
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) = '') AS blanks,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) <> '' AND NOT (regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS unparseable,
       count(DISTINCT customer_id) AS distinct_values FROM order_rows
