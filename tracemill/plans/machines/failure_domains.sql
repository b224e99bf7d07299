WITH RECURSIVE removals AS (
    SELECT DISTINCT machine_id, event_time // 1000000 AS second_no FROM machine_events
    WHERE event_type = 1 AND machine_id IS NOT NULL AND event_time > 0 AND event_time < 9223372036854775807),
links AS MATERIALIZED (
    SELECT a.machine_id, b.machine_id AS partner
    FROM removals a JOIN removals b ON a.second_no = b.second_no AND a.machine_id <> b.machine_id
    GROUP BY ALL HAVING count(*) >= 2),
reachable(machine_id, other) AS (
    SELECT DISTINCT machine_id, machine_id FROM removals
    UNION
    SELECT r.machine_id, l.partner FROM reachable r JOIN links l ON l.machine_id = r.other)
SELECT machine_id, min(other) AS domain_id, count(*) AS domain_size,
       (SELECT count(*) FROM links l WHERE l.machine_id = r.machine_id) AS link_count
FROM reachable r
GROUP BY machine_id
