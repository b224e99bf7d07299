-- Usage rows with a task, a CPU rate and a forward period; identical rows count once.
SELECT DISTINCT *, floor(start_time / 8.64e10)::BIGINT AS day_no, (end_time - start_time) / 1e6 AS period_s
FROM task_usage
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND mean_cpu_usage_rate IS NOT NULL AND end_time > start_time
