WITH delivery AS (
    SELECT 'machine_lines' AS source_table, * FROM machine_lines UNION ALL SELECT 'job_lines', * FROM job_lines
    UNION ALL SELECT 'task_lines', * FROM task_lines UNION ALL SELECT 'usage_lines', * FROM usage_lines),
shards AS (
    SELECT source_table, file_name, count(*) AS line_count, count(*) FILTER (raw_line = '') AS blank_lines,
           count(*) FILTER (contains(raw_line, ',,')) AS gap_lines, sum(strlen(raw_line) + 1)::BIGINT AS byte_count,
           min(integers[1]) FILTER (integers[1] BETWEEN 0 AND 9223372036854775806) AS min_time,
           max(integers[1]) FILTER (integers[1] BETWEEN 0 AND 9223372036854775806) AS max_time
    FROM (SELECT *, {{sources/typed_fields}} FROM delivery)
    GROUP BY source_table, file_name)
SELECT *, EXISTS (FROM shards e WHERE e.source_table = s.source_table AND e.file_name < s.file_name
                                  AND s.min_time < e.max_time) AS overlaps_earlier
FROM shards s
