-- The lines of usage_lines with their typed fields. Empty, absent and malformed fields are null.
SELECT file_name, line_no, raw_line,
       integers[1] AS start_time,
       integers[2] AS end_time,
       integers[3] AS job_id,
       TRY_CAST(integers[4] AS INTEGER) AS task_index,
       integers[5] AS machine_id,
       doubles[6] AS mean_cpu_usage_rate,
       doubles[7] AS canonical_memory_usage,
       doubles[8] AS assigned_memory_usage,
       doubles[9] AS unmapped_page_cache,
       doubles[10] AS total_page_cache,
       doubles[11] AS max_memory_usage,
       doubles[12] AS mean_disk_io_time,
       doubles[13] AS mean_local_disk_space_used,
       doubles[14] AS max_cpu_usage,
       doubles[15] AS max_disk_io_time,
       doubles[16] AS cycles_per_instruction,
       doubles[17] AS memory_accesses_per_instr,
       doubles[18] AS sample_portion,
       TRY_CAST(integers[19] AS INTEGER) AS aggregation_type,
       doubles[20] AS sampled_cpu_usage
FROM (SELECT *, {{sources/typed_fields}} FROM usage_lines)
