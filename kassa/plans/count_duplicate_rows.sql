-- count_duplicate_rows: reference answer in DuckDB SQL over the raw tables
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopping_rows)) AS BIGINT) AS duplicate_rows
FROM shopping_rows
