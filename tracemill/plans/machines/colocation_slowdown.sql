WITH crowded AS (
    SELECT machine_id, cycles_per_instruction AS cpi,
           count(DISTINCT (job_id, task_index)) OVER (PARTITION BY machine_id, floor(start_time / 3e8))
               AS tasks_on_machine
    FROM task_usage
    WHERE start_time IS NOT NULL AND machine_id IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL),
platforms AS (
    SELECT machine_id, arg_max(platform_id, seq) AS platform_id
    FROM machine_events WHERE platform_id IS NOT NULL GROUP BY machine_id)
SELECT platform_id, tasks_on_machine, count(*) AS sample_count, avg(cpi) AS mean_cpi, median(cpi) AS median_cpi
FROM crowded LEFT JOIN platforms USING (machine_id)
WHERE cpi > 0
GROUP BY platform_id, tasks_on_machine
