-- The lines of task_lines with their typed fields. Empty, absent and malformed fields are null.
SELECT file_name, line_no, raw_line,
       integers[1] AS event_time,
       TRY_CAST(integers[2] AS INTEGER) AS missing_info,
       integers[3] AS job_id,
       TRY_CAST(integers[4] AS INTEGER) AS task_index,
       integers[5] AS machine_id,
       TRY_CAST(integers[6] AS INTEGER) AS event_type,
       nullif(texts[7], '') AS user_name,
       TRY_CAST(integers[8] AS INTEGER) AS scheduling_class,
       TRY_CAST(integers[9] AS INTEGER) AS priority,
       doubles[10] AS resource_req_cpu,
       doubles[11] AS resource_req_ram,
       doubles[12] AS resource_req_disk,
       TRY_CAST(integers[13] AS INTEGER) AS constraint_flag
FROM (SELECT *, {{sources/typed_fields}} FROM task_lines)
