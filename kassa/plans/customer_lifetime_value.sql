-- customer_lifetime_value: reference answer in DuckDB SQL over the raw tables
SELECT k AS customer_key, count(*) AS orders, CAST(coalesce(sum(amt), 0) AS DECIMAL(38,2)) AS revenue, min(t) AS first_order, max(t) AS last_order,
       CASE WHEN count(t) >= 2 THEN (epoch_us(max(t)) - epoch_us(min(t))) / 86400000000.0 / (count(t) - 1) END AS avg_gap_days
FROM (SELECT (CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38,18))) AS BIGINT) END) AS k, (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END) AS t, (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END) AS amt FROM (SELECT DISTINCT ON (order_id) * FROM order_rows)) WHERE k IS NOT NULL GROUP BY k
