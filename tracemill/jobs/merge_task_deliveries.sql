WITH offered AS (
    SELECT * EXCLUDE (file_name, line_no, raw_line) FROM ({{sources/parsed_task_lines}})
    WHERE event_time IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL),
inserted AS (FROM offered EXCEPT SELECT * EXCLUDE (seq) FROM task_events)
SELECT job_id, count(*) FILTER (origin = 'stored') AS stored_rows,
       count(*) FILTER (origin = 'inserted') AS inserted_rows,
       count(*) FILTER (origin = 'offered') - inserted_rows AS skipped_lines,
       stored_rows + inserted_rows AS merged_rows,
       count(DISTINCT task_index) FILTER (origin <> 'offered') AS task_count
FROM (SELECT job_id, task_index, 'stored' AS origin FROM task_events
      UNION ALL SELECT job_id, task_index, 'inserted' FROM inserted
      UNION ALL SELECT job_id, task_index, 'offered' FROM offered)
GROUP BY job_id
