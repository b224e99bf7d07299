SELECT start_seq, job_id, task_index,
       row_number() OVER (PARTITION BY job_id, task_index ORDER BY start_time, start_seq)::INTEGER AS run_no,
       machine_id, scheduling_class, priority, start_time, end_time, end_type, end_time - start_time AS duration
FROM ({{plans/tasks/runs}})
