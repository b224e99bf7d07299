WITH samples AS (
    SELECT job_id, task_index, start_time, max(mean_cpu_usage_rate) AS cpu,
           max(mean_local_disk_space_used) AS disk, bool_and(file_name IS NOT NULL) AS is_new
    FROM (FROM task_usage UNION ALL BY NAME ({{sources/parsed_usage_lines}}))
    WHERE start_time IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL
    GROUP BY ALL)
SELECT job_id, floor(start_time / 3.6e9)::BIGINT AS hour_no, count(*) AS sample_count,
       count(*) FILTER (is_new) AS new_samples, avg(cpu) AS mean_cpu, max(disk) AS peak_disk
FROM samples
GROUP BY ALL
