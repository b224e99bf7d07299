SELECT job_id, task_index, event_type, requested, used,
       CASE WHEN requested = 0 THEN 0 ELSE used / requested END AS ratio
FROM ({{plans/resources/paired_peaks}})
WHERE resource = 'disk' AND event_type IN (2, 4)
