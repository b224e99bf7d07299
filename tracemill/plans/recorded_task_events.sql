-- Task events that name a task and have a time that is not after the recording.
SELECT * FROM task_events
WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND event_time < 9223372036854775807
