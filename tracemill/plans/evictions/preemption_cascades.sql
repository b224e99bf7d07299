WITH RECURSIVE evictions AS MATERIALIZED ({{plans/evictions/eviction_causes}}),
chains(seq, root_seq, depth) AS (
    SELECT seq, seq, 0 FROM evictions WHERE parent_seq IS NULL
    UNION ALL
    SELECT e.seq, c.root_seq, c.depth + 1 FROM evictions e JOIN chains c ON e.parent_seq = c.seq)
SELECT seq, job_id, task_index, cause_seq, parent_seq, root_seq, depth,
       count(*) OVER (PARTITION BY root_seq) AS cascade_size
FROM evictions JOIN chains USING (seq)
