WITH arrivals AS (SELECT * REPLACE (seq AS event_time) FROM task_events)
FROM (WITH task_events AS (FROM arrivals) FROM ({{plans/overview/eviction_probability}}))
