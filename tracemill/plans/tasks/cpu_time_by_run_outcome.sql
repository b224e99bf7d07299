SELECT scheduling_class, end_type, count(*) AS run_count, count(r.cpu_s) AS measured_runs,
       sum(duration) / 1e6 AS run_s, coalesce(sum(r.cpu_s), 0) AS cpu_s,
       coalesce(sum(r.cpu_s), 0) / nullif(sum(sum(r.cpu_s)) OVER (PARTITION BY scheduling_class), 0) AS cpu_share
FROM ({{plans/tasks/run_cpu_usage}}) r
GROUP BY scheduling_class, end_type
