SELECT problem, entity_id, count(*) AS row_count
FROM (SELECT 'job_unknown' AS problem, job_id::VARCHAR AS entity_id
      FROM task_events ANTI JOIN job_events USING (job_id)
      UNION ALL
      SELECT 'machine_unknown', machine_id::VARCHAR
      FROM (SELECT machine_id FROM task_events UNION ALL SELECT machine_id FROM task_usage)
      ANTI JOIN machine_events USING (machine_id)
      UNION ALL
      SELECT 'task_unknown', job_id || '_' || task_index
      FROM task_usage ANTI JOIN task_events USING (job_id, task_index)
      UNION ALL
      SELECT 'task_unmeasured', job_id || '_' || task_index
      FROM task_events ANTI JOIN task_usage USING (job_id, task_index) WHERE event_type = 1)
WHERE entity_id IS NOT NULL
GROUP BY ALL
