SELECT seq, machine_id, if(down, 'down', 'running') AS state, start_time, end_time,
       end_time - start_time AS duration, next_type
FROM ({{plans/machines/machine_spans}})
WHERE end_time IS NOT NULL
