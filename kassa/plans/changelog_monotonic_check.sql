-- changelog_monotonic_check: reference answer in DuckDB SQL over the raw tables
SELECT * FROM (
  SELECT source, state, batch_id, total_sum_amount,
         lag(batch_id) OVER w AS prev_batch_id, lag(total_sum_amount) OVER w AS prev_total
  FROM (SELECT source, state, batch_id, max(total_sum_amount) AS total_sum_amount FROM source_state_totals GROUP BY ALL)
  WINDOW w AS (PARTITION BY source, state ORDER BY batch_id))
WHERE total_sum_amount < prev_total
