-- kinds has a letter per field: L bigint, I int, D double, S string.
WITH delivery AS (
    SELECT *, 'machine_lines' AS source_table, 'LLISDD' AS kinds, ['event_time', 'machine_id', 'event_type',
           'platform_id', 'capacity_cpu', 'capacity_mem'] AS names FROM machine_lines
    UNION ALL
    SELECT *, 'job_lines' AS source_table, 'LILISISS' AS kinds, ['event_time', 'missing_info', 'job_id',
           'event_type', 'user_name', 'scheduling_class', 'job_name', 'logical_job_name'] AS names FROM
           job_lines
    UNION ALL
    SELECT *, 'task_lines' AS source_table, 'LILILISIIDDDI' AS kinds, ['event_time', 'missing_info',
           'job_id', 'task_index', 'machine_id', 'event_type', 'user_name', 'scheduling_class', 'priority',
           'resource_req_cpu', 'resource_req_ram', 'resource_req_disk', 'constraint_flag'] AS names FROM
           task_lines
    UNION ALL
    SELECT *, 'usage_lines' AS source_table, 'LLLILDDDDDDDDDDDDDID' AS kinds, ['start_time', 'end_time',
           'job_id', 'task_index', 'machine_id', 'mean_cpu_usage_rate', 'canonical_memory_usage',
           'assigned_memory_usage', 'unmapped_page_cache', 'total_page_cache', 'max_memory_usage',
           'mean_disk_io_time', 'mean_local_disk_space_used', 'max_cpu_usage', 'max_disk_io_time',
           'cycles_per_instruction', 'memory_accesses_per_instr', 'sample_portion', 'aggregation_type',
           'sampled_cpu_usage'] AS names FROM usage_lines),
fields AS (SELECT *, {{sources/typed_fields}} FROM delivery),
faults AS (
    SELECT *,
           [names[i] FOR i IN generate_series(1, len(names)) IF texts[i] <> '' AND CASE kinds[i]
                WHEN 'L' THEN integers[i] IS NULL WHEN 'I' THEN TRY_CAST(integers[i] AS INTEGER) IS NULL
                WHEN 'D' THEN doubles[i] IS NULL ELSE false END][1] AS malformed,
           [names[i] FOR i IN generate_series(1, len(names)) IF texts[i] = '' AND (
                names[i] IN ('event_time', 'start_time', 'end_time', 'event_type', 'job_id', 'task_index')
                OR names[i] = 'machine_id' AND source_table = 'machine_lines')][1] AS missing,
           integers[list_position(names, 'event_type')] AS code
    FROM fields),
judged AS (
    SELECT *, CASE WHEN raw_line = '' THEN 'blank'
                   WHEN len(texts) <> len(names) THEN 'field_count'
                   WHEN malformed IS NOT NULL THEN 'bad_number'
                   WHEN missing IS NOT NULL THEN 'missing_key'
                   WHEN code NOT BETWEEN 0 AND if(source_table = 'machine_lines', 2, 8) THEN 'bad_code'
                   WHEN source_table = 'usage_lines' AND integers[2] <= integers[1] THEN 'bad_interval' END AS reason
    FROM faults)
SELECT source_table, file_name, line_no, reason,
       CASE reason WHEN 'bad_number' THEN malformed WHEN 'missing_key' THEN missing END AS field_name, raw_line
FROM judged WHERE reason IS NOT NULL
