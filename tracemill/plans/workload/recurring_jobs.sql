WITH submissions AS (
    SELECT logical_job_name, event_time FROM job_events
    WHERE job_id IS NOT NULL AND event_type = 0 AND event_time > 0 AND event_time < 9223372036854775807
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time, seq) = 1),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY logical_job_name ORDER BY event_time) AS gap
    FROM submissions),
medians AS (
    SELECT logical_job_name, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS middle
    FROM gaps WHERE gap IS NOT NULL GROUP BY logical_job_name)
SELECT logical_job_name, count(*) AS job_count, min(event_time) AS first_time, max(event_time) AS last_time,
       middle / 1e6 AS median_gap_s, count(*) FILTER (10 * abs(gap - middle)::HUGEINT <= middle) AS regular_gaps,
       middle > 0 AND 5 * regular_gaps >= 4 * count(gap) AS is_periodic
FROM gaps JOIN medians USING (logical_job_name)
GROUP BY logical_job_name, middle
HAVING count(*) >= 4
