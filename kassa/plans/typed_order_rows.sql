-- typed_order_rows: reference answer in DuckDB SQL over the raw tables
SELECT (CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END) AS order_id, (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END) AS created_at, (CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(discount) AS DECIMAL(18,2)) END) AS discount,
       (CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INT) END) AS product_id, (CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INT) END) AS quantity, (CASE WHEN regexp_full_match(trim(subtotal), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(subtotal) AS DECIMAL(18,2)) END) AS subtotal,
       (CASE WHEN regexp_full_match(trim(tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tax) AS DECIMAL(18,2)) END) AS tax, (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END) AS total, (CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38,18))) AS BIGINT) END) AS customer_key
FROM order_rows
