-- changelog_duplicate_appends: reference answer in DuckDB SQL over the raw tables
SELECT source, state, batch_id, count(*) AS copies, count(DISTINCT total_sum_amount) AS distinct_totals,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM source_state_totals GROUP BY source, state, batch_id HAVING count(*) > 1
