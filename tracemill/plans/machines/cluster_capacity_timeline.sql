WITH spans AS ({{plans/machines/machine_spans}})
SELECT mark_time, count(*) FILTER (NOT down) AS machines_up, count(*) FILTER (down) AS machines_down,
       coalesce(sum(capacity_cpu) FILTER (NOT down), 0) AS cpu_up,
       coalesce(sum(capacity_mem) FILTER (NOT down), 0) AS mem_up
FROM (SELECT unnest(generate_series(0, max(start_time), 3600000000)) AS mark_time FROM spans)
LEFT JOIN spans ON start_time <= mark_time AND mark_time < coalesce(end_time, 9223372036854775807)
GROUP BY mark_time
