SELECT r.start_seq, r.job_id, r.task_index, r.scheduling_class, r.end_type, r.end_time - r.start_time AS duration,
       sum(s.mean_cpu_usage_rate * (least(r.end_time, s.end_time) - greatest(r.start_time, s.start_time)) / 1e6)
           AS cpu_s
FROM ({{plans/tasks/runs}}) r
LEFT JOIN ({{plans/distinct_cpu_samples}}) s
  ON s.job_id = r.job_id AND s.task_index = r.task_index
 AND least(r.end_time, s.end_time) > greatest(r.start_time, s.start_time)
WHERE r.end_type IS NOT NULL
GROUP BY ALL
