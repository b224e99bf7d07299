WITH profiles AS (
    SELECT 'machine_events' AS table_name, *
    FROM (UNPIVOT (SELECT {{plans/quality/column_figures}} FROM machine_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'job_events', * FROM (UNPIVOT (SELECT {{plans/quality/column_figures}} FROM job_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'task_events', * FROM (UNPIVOT (SELECT {{plans/quality/column_figures}} FROM task_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'task_usage', * FROM (UNPIVOT (SELECT {{plans/quality/column_figures}} FROM task_usage) ON COLUMNS(*)))
SELECT table_name, name AS column_name, unnest(value) FROM profiles WHERE name <> 'seq'
