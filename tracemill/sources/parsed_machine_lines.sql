-- The lines of machine_lines with their typed fields. Empty, absent and malformed fields are null.
SELECT file_name, line_no, raw_line,
       integers[1] AS event_time,
       integers[2] AS machine_id,
       TRY_CAST(integers[3] AS INTEGER) AS event_type,
       nullif(texts[4], '') AS platform_id,
       doubles[5] AS capacity_cpu,
       doubles[6] AS capacity_mem
FROM (SELECT *, {{sources/typed_fields}} FROM machine_lines)
