SELECT job_id, task_index, machine_id, start_time, max(end_time) AS end_time,
       floor(start_time / 8.64e10)::BIGINT AS day_no, count(*) AS copies,
       max(mean_cpu_usage_rate) AS mean_cpu_usage_rate, max(canonical_memory_usage) AS canonical_memory_usage,
       max(mean_local_disk_space_used) AS mean_local_disk_space_used
FROM task_usage
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND machine_id IS NOT NULL AND end_time > start_time
GROUP BY job_id, task_index, machine_id, start_time
