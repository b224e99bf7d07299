WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM (SELECT row_no, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(1, total - 2)),
sized AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sized a ON a.row_no = one JOIN sized b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT row_no, doc_id AS reached_id FROM sized
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sized JOIN reached USING (row_no) GROUP BY row_no, doc_id, n_shingles
