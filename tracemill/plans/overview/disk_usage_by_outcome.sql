SELECT event_type, count(ratio) AS task_count, coalesce(avg(ratio), 0) AS avg_ratio
FROM (VALUES (4), (2)) cohorts(event_type)
LEFT JOIN (SELECT event_type, CASE WHEN requested = 0 THEN 0 ELSE used / requested END AS ratio
           FROM ({{plans/resources/paired_peaks}}) WHERE resource = 'disk') USING (event_type)
GROUP BY event_type
