SELECT resource, event_type, count(ratio) AS task_count, count(*) FILTER (used > requested) AS over_count,
       coalesce(avg(ratio), 0) AS avg_ratio, coalesce(median(ratio), 0) AS median_ratio
FROM (SELECT resource, unnest([2, 3, 4, 5, 6]) AS event_type FROM (VALUES ('cpu'), ('ram'), ('disk')) r(resource))
LEFT JOIN (SELECT *, CASE WHEN requested = 0 THEN 0 ELSE used / requested END AS ratio
           FROM ({{plans/resources/paired_peaks}})) USING (resource, event_type)
GROUP BY resource, event_type
