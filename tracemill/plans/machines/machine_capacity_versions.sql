WITH changes AS (
    SELECT * FROM ({{plans/machines/machine_spans}})
    WINDOW machine AS (PARTITION BY machine_id ORDER BY start_time, seq)
    QUALIFY row_number() OVER machine = 1
         OR platform_id IS DISTINCT FROM lag(platform_id) OVER machine
         OR capacity_cpu IS DISTINCT FROM lag(capacity_cpu) OVER machine
         OR capacity_mem IS DISTINCT FROM lag(capacity_mem) OVER machine)
SELECT machine_id, (row_number() OVER versions)::INTEGER AS version_no, platform_id, capacity_cpu, capacity_mem,
       start_time AS valid_from, lead(start_time) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY machine_id ORDER BY start_time, seq)
