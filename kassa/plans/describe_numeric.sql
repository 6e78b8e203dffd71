-- describe_numeric: reference answer in DuckDB SQL over the raw tables
SELECT 'age' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age AS DOUBLE) AS v FROM shopping_rows WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(quantity AS DOUBLE) AS v FROM shopping_rows WHERE quantity IS NOT NULL AND NOT isnan(CAST(quantity AS DOUBLE)))
UNION ALL
SELECT 'price' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(price AS DOUBLE) AS v FROM shopping_rows WHERE price IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE)))
