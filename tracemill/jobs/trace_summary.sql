SELECT 'capacity' AS analysis, capacity_cpu AS group_key, machine_count::DOUBLE AS figure
FROM ({{plans/overview/cpu_capacity_distribution}})
UNION ALL SELECT 'downtime', NULL, lost_pct FROM ({{plans/overview/machine_downtime}})
UNION ALL SELECT 'classes', scheduling_class, event_count FROM ({{plans/overview/scheduling_class_distribution}})
UNION ALL SELECT 'eviction', scheduling_class, eviction_probability FROM ({{plans/overview/eviction_probability}})
UNION ALL SELECT 'disk', event_type, avg_ratio FROM ({{plans/overview/disk_usage_by_outcome}})
