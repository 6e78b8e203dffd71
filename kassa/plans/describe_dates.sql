-- describe_dates: reference answer in DuckDB SQL over the raw tables
WITH d AS (SELECT CAST((CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS TIMESTAMP) AS t, epoch_us(CAST((CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) AS TIMESTAMP)) AS us FROM shopping_rows)
SELECT count(t) AS count, make_timestamp(CAST(floor(avg(CAST(us AS HUGEINT))) AS BIGINT)) AS mean, min(t) AS min,
       make_timestamp(CAST(floor(quantile_cont(us, 0.25)) AS BIGINT)) AS p25,
       make_timestamp(CAST(floor(quantile_cont(us, 0.5)) AS BIGINT)) AS p50,
       make_timestamp(CAST(floor(quantile_cont(us, 0.75)) AS BIGINT)) AS p75, max(t) AS max
FROM d WHERE t IS NOT NULL
