"""DataFrame operators: dedup, joins, ranking, profiling, sketches, baskets."""
