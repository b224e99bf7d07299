WITH days AS (
    SELECT *, unnest(generate_series(floor(start_time / 8.64e10)::BIGINT, floor(end_time / 8.64e10)::BIGINT)) AS day_no
    FROM ({{plans/machines/machine_spans}}) WHERE capacity_cpu IS NOT NULL AND end_time IS NOT NULL),
pieces AS (
    SELECT *, (least(end_time, (day_no + 1) * 86400000000) - greatest(start_time, day_no * 86400000000)) / 1e6 AS length
    FROM days)
SELECT day_no, platform_id, coalesce(sum(capacity_cpu * length) FILTER (NOT down), 0) AS cpu_s_running,
       coalesce(sum(capacity_cpu * length) FILTER (down), 0) AS cpu_s_down,
       100 * cpu_s_down / nullif(cpu_s_running + cpu_s_down, 0) AS lost_pct
FROM pieces WHERE length > 0
GROUP BY day_no, platform_id
