WITH known AS (
    SELECT * EXCLUDE (seq) FROM machine_events WHERE machine_id IS NOT NULL AND event_time < 9223372036854775807
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, seq DESC) = 1),
offered AS (
    SELECT * EXCLUDE (file_name, line_no, raw_line) FROM ({{sources/parsed_machine_lines}})
    WHERE machine_id IS NOT NULL AND event_time < 9223372036854775807
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, file_name DESC, line_no DESC) = 1),
written AS (
    SELECT o.*, if(k.machine_id IS NULL, 'inserted', 'updated') AS upsert_action
    FROM offered o LEFT JOIN known k ON k.machine_id = o.machine_id
    WHERE k.machine_id IS NULL OR o.event_time >= k.event_time)
SELECT machine_id, event_time, event_type, platform_id, capacity_cpu, capacity_mem,
       event_type IS DISTINCT FROM 1 AS is_up, upsert_action
FROM (FROM written UNION ALL SELECT *, 'kept' FROM known ANTI JOIN written USING (machine_id))
