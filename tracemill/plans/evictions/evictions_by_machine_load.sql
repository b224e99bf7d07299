WITH evicted AS (
    SELECT machine_id, floor(event_time / 3e8)::BIGINT AS slot_no,
           count(DISTINCT (job_id, task_index, event_time)) AS n
    FROM task_events WHERE event_type = 2 AND job_id IS NOT NULL AND task_index IS NOT NULL
    GROUP BY ALL)
SELECT floor(10 * cpu_load + 1e-9)::BIGINT AS load_band, count(*) AS slot_count,
       sum(task_count)::BIGINT AS task_slots, count(n) AS slots_with_eviction,
       coalesce(sum(n), 0)::BIGINT AS evictions, evictions / task_slots AS evictions_per_task
FROM ({{plans/machine_slot_loads}}) LEFT JOIN evicted USING (machine_id, slot_no)
GROUP BY load_band
