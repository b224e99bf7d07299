WITH machine_events AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq
    FROM ({{sources/parsed_machine_lines}}) WHERE raw_line <> '')
SELECT *, 'CPU capacity: ' || rtrim(rtrim(capacity_cpu::VARCHAR::DECIMAL(38, 18)::VARCHAR, '0'), '.')
              || ', count: ' || machine_count AS report_line
FROM ({{plans/overview/cpu_capacity_distribution}})
