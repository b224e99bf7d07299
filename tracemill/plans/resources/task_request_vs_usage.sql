SELECT *, CASE WHEN requested = 0 THEN 0 ELSE used / requested END AS ratio, used > requested AS over_request
FROM (SELECT job_id, task_index, resource, max(requested) AS requested, max(used) AS used
      FROM ({{plans/resources/paired_peaks}}) GROUP BY ALL)
