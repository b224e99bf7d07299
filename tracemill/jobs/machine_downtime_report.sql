WITH machine_events AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq
    FROM ({{sources/parsed_machine_lines}}) WHERE raw_line <> ''),
totals AS (
    SELECT *, [format('{}h:{}m:{}s', t // 3600000000, t // 60000000 % 60, t // 1000000 % 60)
               FOR t IN [time_running::HUGEINT, time_down::HUGEINT]] AS texts
    FROM ({{plans/overview/machine_downtime}}))
SELECT time_running, time_down, lost_pct, texts[1] AS running_text, texts[2] AS down_text FROM totals
