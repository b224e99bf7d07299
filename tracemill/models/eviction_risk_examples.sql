SELECT start_seq, (end_type = 2)::INTEGER AS label, job_id % 5 = 0 AS held_out
FROM ({{plans/tasks/runs}})
WHERE end_type IN (2, 4, 5, 6)
