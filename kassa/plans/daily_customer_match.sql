-- daily_customer_match: reference answer in DuckDB SQL over the raw tables
WITH o AS (
  SELECT CAST(CASE
           WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
           WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END AS DATE) AS order_date,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38,18))) AS BIGINT) END AS k,
         CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END AS amount
  FROM order_rows),
m AS (SELECT o.*, k IN (SELECT id FROM customer_rows) AS matched FROM o WHERE order_date IS NOT NULL)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE coalesce(matched, false)) AS matched_orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(amount) FILTER (WHERE coalesce(matched, false)) AS DECIMAL(38,2)) AS matched_amount,
       count(*) FILTER (WHERE coalesce(matched, false)) / count(*) AS match_rate
FROM m GROUP BY order_date
