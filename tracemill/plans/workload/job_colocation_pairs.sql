WITH runs AS (SELECT * FROM ({{plans/tasks/runs}}) WHERE end_type IS NOT NULL)
SELECT a.job_id AS job_a, b.job_id AS job_b, count(*) AS run_pairs, count(DISTINCT a.machine_id) AS machine_count,
       sum(least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time)) / 1e6 AS shared_s
FROM runs a JOIN runs b ON a.machine_id = b.machine_id AND a.job_id < b.job_id
WHERE least(a.end_time, b.end_time) > greatest(a.start_time, b.start_time)
GROUP BY ALL
