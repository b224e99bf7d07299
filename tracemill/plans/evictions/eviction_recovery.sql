WITH evictions AS (
    SELECT priority, (lead(start_time) OVER task - end_time) / 1e6 AS delay,
           lead(machine_id) OVER task = machine_id AS stayed, lead(end_type) OVER task AS next_end
    FROM ({{plans/tasks/runs}}) WHERE end_type IS NOT NULL
    WINDOW task AS (PARTITION BY job_id, task_index ORDER BY start_time, start_seq)
    QUALIFY end_type = 2)
SELECT priority, count(*) AS evictions, count(delay) AS recovered, count(*) FILTER (stayed) AS same_machine,
       count(*) FILTER (next_end = 2) AS evicted_again, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM evictions
GROUP BY priority
