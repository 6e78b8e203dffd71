-- topic_partition_summary: reference answer in DuckDB SQL over the raw tables
WITH log AS (SELECT topic, "partition", "offset", "timestamp", value FROM shopping_topic
             UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM order_topic),
     b AS (SELECT topic, "partition", count(*) FILTER (WHERE "timestamp" < prev) AS backwards FROM (
             SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM log) GROUP BY ALL)
SELECT l.topic, l."partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, min("timestamp") AS min_time, max("timestamp") AS max_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values, b.backwards
FROM log l JOIN b ON l.topic = b.topic AND l."partition" = b."partition" GROUP BY l.topic, l."partition", b.backwards
