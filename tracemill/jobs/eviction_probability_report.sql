WITH task_events AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq
    FROM ({{sources/parsed_task_lines}}) WHERE raw_line <> '')
SELECT *, printf('Scheduling Class %s: %.2f%%', coalesce(scheduling_class::VARCHAR, ''),
                 round_even(10000 * evicted / greatest(evicted + non_evicted, 1), 0) / 100) AS report_line
FROM ({{plans/overview/eviction_probability}})
