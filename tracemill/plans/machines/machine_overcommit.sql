WITH runs AS (SELECT * FROM ({{plans/tasks/runs}}) WHERE end_time > start_time),
capacities AS (
    SELECT machine_id, event_time, arg_max(capacity_cpu, seq) AS capacity FROM machine_events
    WHERE capacity_cpu IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
instants AS (
    SELECT *, lead(moment) OVER (PARTITION BY machine_id ORDER BY moment)::HUGEINT - moment AS length
    FROM (SELECT machine_id, start_time AS moment FROM runs UNION SELECT machine_id, end_time FROM runs
          UNION SELECT machine_id, event_time FROM capacities)),
busy AS (
    SELECT i.*, count(*) AS run_count, sum(coalesce(resource_req_cpu, 0)) AS promised
    FROM instants i JOIN runs r ON r.machine_id = i.machine_id AND r.start_time <= moment AND moment < r.end_time
    GROUP BY ALL)
SELECT b.machine_id, max(run_count) AS peak_runs, max(promised) AS peak_cpu, sum(length) / 1e6 AS busy_s,
       coalesce(sum(length) FILTER (promised - capacity > 1e-9), 0) / 1e6 AS overcommitted_s
FROM busy b ASOF LEFT JOIN capacities c ON b.machine_id = c.machine_id AND b.moment >= c.event_time
GROUP BY b.machine_id
