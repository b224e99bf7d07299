-- The fields of raw_line as three lists: as text, as integers and as finite doubles.
string_split(raw_line, ',') AS texts,
[CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END
 FOR f IN string_split(raw_line, ',')] AS integers,
[CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
 FOR f IN string_split(raw_line, ',')] AS doubles
