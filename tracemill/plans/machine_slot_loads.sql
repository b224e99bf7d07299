-- Per machine and five-minute slot, its tasks and the sum of their highest CPU rates.
SELECT machine_id, slot_no, count(*) AS task_count, sum(rate) AS cpu_load
FROM (SELECT machine_id, floor(start_time / 3e8)::BIGINT AS slot_no, job_id, task_index,
             max(mean_cpu_usage_rate) AS rate
      FROM task_usage
      WHERE start_time IS NOT NULL AND machine_id IS NOT NULL AND job_id IS NOT NULL
        AND task_index IS NOT NULL AND mean_cpu_usage_rate IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
