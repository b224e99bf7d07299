-- Jobs submitted during the recording, with their last event and their side of the cutoff at day 3.
SELECT *, CASE WHEN submit_time >= 2.592e11 THEN true WHEN last_time < 2.592e11 THEN false END AS held_out
FROM (SELECT job_id, min(event_time) FILTER (event_type = 0) AS submit_time, max(event_time) AS last_time,
             last(event_type ORDER BY event_time, seq) AS last_type
      FROM job_events WHERE job_id IS NOT NULL AND event_time < 9223372036854775807 GROUP BY job_id)
WHERE submit_time <> 0
