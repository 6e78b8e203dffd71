-- daily_order_totals: reference answer in DuckDB SQL over the raw tables
SELECT CAST(t AS DATE) AS order_date, count(*) AS orders, CAST(coalesce(sum(amt), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(amt) AS DOUBLE) / count(amt) AS avg_order
FROM (SELECT (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END) AS t, (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END) AS amt FROM (SELECT DISTINCT ON (order_id) * FROM order_rows)) WHERE t IS NOT NULL GROUP BY 1
