-- shopping_row_validation: reference answer in DuckDB SQL over the raw tables
SELECT invoice_no, reasons FROM (
  SELECT invoice_no, list_filter([
    CASE WHEN (CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END,
    CASE WHEN gender IS NULL OR lower(trim(gender)) NOT IN ('female', 'male') THEN 'bad_gender' END,
    CASE WHEN age IS NULL OR age < 1 OR age > 120 THEN 'bad_age' END,
    CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
    CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price' END,
    CASE WHEN payment_method IS NULL OR lower(trim(payment_method)) NOT IN ('cash', 'credit card', 'debit card') THEN 'bad_payment' END,
    CASE WHEN shopping_mall IS NULL OR trim(shopping_mall) = '' THEN 'no_mall' END], lambda x: x IS NOT NULL) AS reasons
  FROM shopping_rows) WHERE len(reasons) > 0
