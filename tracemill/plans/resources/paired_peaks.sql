-- Per task, resource and event type: the largest request on events of that type, and the task's peak usage.
SELECT *
FROM (SELECT job_id, task_index, event_type, resource, max(amount) AS requested
      FROM task_events
      UNPIVOT (amount FOR resource IN (resource_req_cpu AS cpu, resource_req_ram AS ram, resource_req_disk AS disk))
      GROUP BY ALL)
JOIN (SELECT job_id, task_index, resource, max(amount) AS used
      FROM task_usage
      UNPIVOT (amount FOR resource IN (mean_cpu_usage_rate AS cpu, canonical_memory_usage AS ram,
                                       mean_local_disk_space_used AS disk))
      GROUP BY ALL) USING (job_id, task_index, resource)
