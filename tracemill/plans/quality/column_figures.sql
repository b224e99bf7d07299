-- One struct of figures for every column of a table.
struct_pack(
    row_count := count(*),
    null_count := count(*) - count(COLUMNS(*)),
    distinct_count := count(DISTINCT COLUMNS(*)),
    min_value := min(CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR' THEN TRY_CAST(COLUMNS(*) AS DOUBLE) END),
    max_value := max(CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR' THEN TRY_CAST(COLUMNS(*) AS DOUBLE) END),
    max_length := max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR)::INTEGER END))
