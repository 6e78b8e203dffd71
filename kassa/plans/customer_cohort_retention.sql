-- customer_cohort_retention: reference answer in DuckDB SQL over the raw tables
WITH c AS (SELECT id, date_trunc('month', min(created_at)) AS cm FROM customer_rows GROUP BY id),
     s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
     o AS (SELECT DISTINCT k, date_trunc('month', t) AS om FROM (SELECT (CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38,18))) AS BIGINT) END) AS k, (CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(trim(created_at), '%Y-%m-%dT%H:%M:%S.%gZ')
      WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(created_at), '%Y-%m-%d') END) AS t FROM (SELECT DISTINCT ON (order_id) * FROM order_rows)) WHERE k IS NOT NULL AND t IS NOT NULL),
     a AS (SELECT c.cm, CAST(date_diff('month', c.cm, o.om) AS INT) AS months_since, count(DISTINCT o.k) AS active_customers
           FROM o JOIN c ON o.k = c.id GROUP BY 1, 2)
SELECT strftime(a.cm, '%Y-%m') AS cohort, a.months_since, s.cohort_size, a.active_customers, a.active_customers / s.cohort_size AS retention
FROM a JOIN s ON a.cm = s.cm
