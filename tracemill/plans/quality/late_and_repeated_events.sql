WITH arrivals AS (
    SELECT 'machine_events' AS table_name, seq, event_time, machine_id::VARCHAR AS entity FROM machine_events
    UNION ALL SELECT 'job_events', seq, event_time, job_id::VARCHAR FROM job_events
    UNION ALL SELECT 'task_events', seq, event_time, job_id || '_' || task_index FROM task_events),
records AS (
    SELECT 'machine_events' AS table_name, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (seq) FROM machine_events)
    UNION ALL SELECT 'job_events', count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM job_events)
    UNION ALL SELECT 'task_events', count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM task_events)),
sizes AS (SELECT table_name, count(*) AS size FROM arrivals GROUP BY ALL),
timed AS (
    SELECT table_name, entity,
           max(event_time) OVER (PARTITION BY table_name ORDER BY seq) - event_time AS lateness,
           entity IS NOT NULL
               AND max(event_time) OVER (PARTITION BY table_name, entity ORDER BY seq) > event_time AS entity_late
    FROM arrivals WHERE event_time < 9223372036854775807)
SELECT table_name, coalesce(size, 0) AS row_count, coalesce(size, 0) - n AS repeated_rows,
       count(*) FILTER (lateness > 0) AS late_rows, coalesce(max(lateness), 0) AS max_lateness,
       count(*) FILTER (entity_late) AS entity_late_rows,
       count(DISTINCT entity) FILTER (entity_late) AS late_entities
FROM records LEFT JOIN sizes USING (table_name) LEFT JOIN timed USING (table_name)
GROUP BY table_name, size, n
