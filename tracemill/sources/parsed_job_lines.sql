-- The lines of job_lines with their typed fields. Empty, absent and malformed fields are null.
SELECT file_name, line_no, raw_line,
       integers[1] AS event_time,
       TRY_CAST(integers[2] AS INTEGER) AS missing_info,
       integers[3] AS job_id,
       TRY_CAST(integers[4] AS INTEGER) AS event_type,
       nullif(texts[5], '') AS user_name,
       TRY_CAST(integers[6] AS INTEGER) AS scheduling_class,
       nullif(texts[7], '') AS job_name,
       nullif(texts[8], '') AS logical_job_name
FROM (SELECT *, {{sources/typed_fields}} FROM job_lines)
