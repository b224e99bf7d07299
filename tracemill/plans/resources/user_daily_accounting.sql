WITH owners AS (
    SELECT job_id, arg_min(user_name, seq) AS user_name FROM job_events WHERE user_name IS NOT NULL GROUP BY job_id),
days AS (
    SELECT user_name, day_no, count(DISTINCT job_id) AS job_count, count(DISTINCT (job_id, task_index)) AS task_count,
           sum(mean_cpu_usage_rate * period_s) AS cpu_s,
           sum(coalesce(canonical_memory_usage, 0) * period_s) AS memory_s
    FROM ({{plans/distinct_cpu_samples}}) LEFT JOIN owners USING (job_id)
    GROUP BY user_name, day_no)
SELECT *, cpu_s / nullif(sum(cpu_s) OVER (PARTITION BY day_no), 0) AS cpu_share,
       sum(cpu_s) OVER (PARTITION BY user_name ORDER BY day_no) AS cumulative_cpu_s
FROM days
