WITH points AS (
    SELECT job_id, task_index, start_time, max(mean_cpu_usage_rate) AS cpu_rate FROM task_usage
    WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND start_time IS NOT NULL
      AND mean_cpu_usage_rate IS NOT NULL
    GROUP BY ALL)
SELECT *, count(*) OVER history AS history_count, max(cpu_rate) OVER history AS history_max,
       avg(cpu_rate) OVER history AS history_mean
FROM points
WINDOW history AS (PARTITION BY job_id, task_index ORDER BY start_time ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 3 AND history_max > 0 AND cpu_rate > 2 * history_max
