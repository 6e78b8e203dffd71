-- order_total_consistency: reference answer in DuckDB SQL over the raw tables
SELECT order_id, expected, total, CAST(total - expected AS DECIMAL(20,2)) AS difference FROM (
  SELECT order_id, CAST((CASE WHEN regexp_full_match(trim(subtotal), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(subtotal) AS DECIMAL(18,2)) END) + (CASE WHEN regexp_full_match(trim(tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tax) AS DECIMAL(18,2)) END) - coalesce((CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(discount) AS DECIMAL(18,2)) END), 0) AS DECIMAL(20,2)) AS expected, (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END) AS total
  FROM order_rows
  WHERE (CASE WHEN regexp_full_match(trim(subtotal), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(subtotal) AS DECIMAL(18,2)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(tax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tax) AS DECIMAL(18,2)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(18,2)) END) IS NOT NULL
    AND (discount IS NULL OR (CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(discount) AS DECIMAL(18,2)) END) IS NOT NULL))
WHERE abs(expected - total) > 0.005
