SELECT file_name, count(*) FILTER (loaded) AS loaded_rows, count(*) - loaded_rows AS rejected_rows,
       min(start_time) FILTER (loaded) AS min_start_time, max(end_time) FILTER (loaded) AS max_end_time,
       sum(mean_local_disk_space_used) FILTER (loaded) AS disk_sum
FROM (SELECT *, job_id IS NOT NULL AND task_index IS NOT NULL AND end_time > start_time AS loaded
      FROM ({{sources/parsed_usage_lines}}))
GROUP BY file_name
