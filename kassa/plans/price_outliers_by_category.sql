-- price_outliers_by_category: reference answer in DuckDB SQL over the raw tables
WITH r AS (SELECT invoice_no, category, price FROM (SELECT DISTINCT ON (invoice_no) * FROM shopping_rows) WHERE price IS NOT NULL AND NOT isnan(price)),
     s AS (SELECT category, count(*) AS n, avg(price) AS m, stddev_samp(price) AS sd FROM r GROUP BY category)
SELECT r.invoice_no, r.category, r.price, s.m AS category_mean, (r.price - s.m) / s.sd AS z
FROM r JOIN s ON r.category IS NOT DISTINCT FROM s.category
WHERE s.n >= 2 AND s.sd > 0 AND abs(r.price - s.m) > 3 * s.sd
