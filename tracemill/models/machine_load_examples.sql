WITH loads AS ({{plans/machine_slot_loads}})
SELECT l.machine_id, l.slot_no, l.cpu_load, coalesce(n.cpu_load, 0) AS next_load,
       CASE WHEN l.slot_no >= 864 THEN true WHEN l.slot_no < 863 THEN false END AS held_out
FROM loads l LEFT JOIN loads n ON n.machine_id = l.machine_id AND n.slot_no = l.slot_no + 1
WHERE l.slot_no < (SELECT max(slot_no) FROM loads)
