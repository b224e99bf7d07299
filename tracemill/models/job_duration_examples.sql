SELECT job_id, (last_time - submit_time) / 1e6 AS actual_s, held_out
FROM ({{models/submitted_jobs}})
WHERE last_type = 4
