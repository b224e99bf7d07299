WITH periods AS (
    SELECT DISTINCT job_id, task_index, start_time, end_time FROM task_usage
    WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND end_time > start_time),
openings AS (
    SELECT DISTINCT job_id, task_index, start_time AS covered_from FROM periods p
    WHERE NOT EXISTS (FROM periods q WHERE q.job_id = p.job_id AND q.task_index = p.task_index
                      AND q.start_time < p.start_time AND q.end_time >= p.start_time))
SELECT p.job_id, p.task_index, covered_from, max(end_time) AS covered_to, count(*) AS period_count,
       TRY_CAST(sum(end_time - start_time) - (max(end_time) - covered_from) AS BIGINT) AS overlap_time,
       covered_from - lag(max(end_time)) OVER (PARTITION BY p.job_id, p.task_index ORDER BY covered_from)
           AS gap_before
FROM periods p
ASOF JOIN openings o ON p.job_id = o.job_id AND p.task_index = o.task_index AND p.start_time >= o.covered_from
GROUP BY p.job_id, p.task_index, covered_from
