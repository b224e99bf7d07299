WITH spans AS (
    SELECT *, (end_time - start_time) / 1e6 AS length,
           count(*) FILTER (NOT down) OVER (PARTITION BY machine_id ORDER BY start_time, seq) AS streak
    FROM ({{plans/machines/machine_spans}})),
totals AS (
    SELECT machine_id, coalesce(sum(length) FILTER (NOT down), 0) AS running_s,
           coalesce(sum(length) FILTER (down), 0) AS down_s
    FROM spans GROUP BY machine_id),
streaks AS (
    SELECT machine_id, streak, CASE WHEN count(end_time) = count(*) THEN sum(length) END AS repair_s
    FROM spans WHERE down GROUP BY machine_id, streak)
SELECT machine_id, running_s, down_s, count(streak) AS outages, count(repair_s) AS repaired_outages,
       running_s / nullif(running_s + down_s, 0) AS availability, running_s / nullif(outages, 0) AS mtbf_s,
       avg(repair_s) AS mttr_s, max(repair_s) AS longest_outage_s
FROM totals LEFT JOIN streaks USING (machine_id)
GROUP BY machine_id, running_s, down_s
