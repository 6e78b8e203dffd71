-- customer_dimension_latest: reference answer in DuckDB SQL over the raw tables
SELECT id, source, state, city, birth_date, created_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, source DESC NULLS LAST, state DESC NULLS LAST,
                               city DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_rows d WHERE d.id = r.id)) AS versions
  FROM customer_rows r) WHERE rn = 1
