SELECT capacity_cpu, count(*) AS machine_count
FROM (SELECT capacity_cpu FROM machine_events
      WHERE machine_id IS NOT NULL AND event_type IS NOT NULL
        AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time NULLS FIRST, seq) = 1)
GROUP BY capacity_cpu
