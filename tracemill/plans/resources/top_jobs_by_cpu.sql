WITH classes AS (
    SELECT job_id, arg_min(scheduling_class, seq) AS scheduling_class
    FROM job_events WHERE scheduling_class IS NOT NULL GROUP BY job_id),
jobs AS (
    SELECT day_no, scheduling_class, job_id, sum(mean_cpu_usage_rate * period_s) AS cpu_s
    FROM ({{plans/distinct_cpu_samples}}) LEFT JOIN classes USING (job_id) GROUP BY ALL)
SELECT day_no, scheduling_class, (row_number() OVER ranking)::INTEGER AS rank_no, job_id, cpu_s,
       sum(cpu_s) OVER ranking / nullif(sum(cpu_s) OVER (PARTITION BY day_no, scheduling_class), 0)
           AS cumulative_share
FROM jobs
WINDOW ranking AS (PARTITION BY day_no, scheduling_class ORDER BY round(cpu_s, 7) DESC, job_id)
QUALIFY rank_no <= 10
