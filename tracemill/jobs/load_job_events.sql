WITH shards AS (
    SELECT file_name, sum(max(line_no)) OVER (ORDER BY file_name) - max(line_no) AS lines_before
    FROM job_lines GROUP BY file_name)
SELECT file_name, line_no, (lines_before + line_no)::BIGINT AS seq, p.* EXCLUDE (file_name, line_no, raw_line)
FROM ({{sources/parsed_job_lines}}) p JOIN shards USING (file_name)
WHERE raw_line <> ''
