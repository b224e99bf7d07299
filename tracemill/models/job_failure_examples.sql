SELECT job_id, (last_type = 3)::INTEGER AS label, held_out
FROM ({{models/submitted_jobs}})
WHERE last_type IN (3, 4)
