WITH task_events AS ({{sources/parsed_task_lines}}), task_usage AS ({{sources/parsed_usage_lines}}),
cohorts AS (
    SELECT *, trunc(avg_ratio)::VARCHAR::DECIMAL(34, 4)
                  + (round_even(avg_ratio % 1 * 10000, 0) / 10000)::DECIMAL(5, 4) AS shown
    FROM ({{plans/overview/disk_usage_by_outcome}}))
SELECT event_type, task_count, avg_ratio, shown::VARCHAR AS ratio_text,
       (shown * 100)::DECIMAL(38, 2) || '%' AS pct_text
FROM cohorts
