-- current_totals_from_changelog: reference answer in DuckDB SQL over the raw tables
SELECT source, state, total_sum_amount, batch_id AS last_batch_id, processed_at AS last_processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, state ORDER BY batch_id DESC, processed_at DESC, total_sum_amount DESC) AS rn
  FROM source_state_totals) WHERE rn = 1
