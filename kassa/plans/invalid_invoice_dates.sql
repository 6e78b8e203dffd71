-- invalid_invoice_dates: reference answer in DuckDB SQL over the raw tables
SELECT invoice_no, invoice_date AS invoice_date_text FROM shopping_rows
WHERE invoice_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) IS NULL
