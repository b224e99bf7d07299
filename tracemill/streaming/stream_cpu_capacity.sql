WITH kept AS (
    SELECT *, row_number() OVER machine = 1 AS is_first, lead(seq) OVER machine IS NULL AS is_last
    FROM machine_events
    WHERE machine_id IS NOT NULL AND event_type IS NOT NULL AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL
    WINDOW machine AS (PARTITION BY machine_id ORDER BY event_time NULLS FIRST, seq))
SELECT capacity_cpu, count(*) FILTER (is_first) AS machine_count,
       count(*) FILTER (is_last AND event_type <> 1) AS online_count
FROM kept
GROUP BY capacity_cpu
HAVING machine_count + online_count > 0
