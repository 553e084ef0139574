-- Master rows with problems and the sorted list of their problem codes.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM case_master),
rule_states AS (SELECT DISTINCT s FROM (SELECT from_state AS s FROM workflow_rules UNION ALL SELECT to_state FROM workflow_rules) WHERE s IS NOT NULL),
dup AS (SELECT ref FROM case_master GROUP BY ref HAVING count(*) > 1),
e AS (SELECT rid, 'e' AS h, u.x.estado AS v, NULL::DOUBLE AS d, u.x."timestamp" AS ts, u.i
      FROM (SELECT rid, UNNEST(estado) AS x, generate_subscripts(estado, 1) AS i FROM m) AS u
      UNION ALL
      SELECT rid, 'c', NULL, u.x.importe, u.x."timestamp", u.i
      FROM (SELECT rid, UNNEST(cuantia) AS x, generate_subscripts(cuantia, 1) AS i FROM m) AS u),
seq AS (SELECT *, lag(ts) OVER (PARTITION BY rid, h ORDER BY i) AS prev_ts, i > 1 AS has_prev FROM e),
flags AS (
    SELECT rid,
           bool_or(has_prev AND ((prev_ts IS NOT NULL AND ts IS NULL) OR ts < prev_ts)) AS unsorted,
           bool_or((h = 'e' AND v IS NULL) OR (h = 'c' AND d IS NULL) OR ts IS NULL) AS null_field,
           bool_or(h = 'e' AND v IS NOT NULL AND v NOT IN (SELECT s FROM rule_states)) AS unknown_state
    FROM seq GROUP BY rid),
rep AS (SELECT DISTINCT rid FROM e GROUP BY rid, h, v, d, ts HAVING count(*) > 1),
p AS (
    SELECT m.ref, [x FOR x IN [
        CASE WHEN NOT coalesce(regexp_full_match(m.juzgado, 'Juzgado ([1-9]|[1-4][0-9]|50)'), false) THEN 'bad_court' END,
        CASE WHEN m.procedimiento IS NULL OR m.procedimiento NOT IN ('Verbal', 'Ordinario') THEN 'bad_procedure' END,
        CASE WHEN NOT coalesce(regexp_full_match(m.ref, '[0-9a-f]{8}'), false) THEN 'bad_ref' END,
        CASE WHEN m.ref IN (SELECT ref FROM dup) THEN 'duplicate_ref' END,
        CASE WHEN len(m.estado) = 0 THEN 'no_states' END,
        CASE WHEN coalesce(f.null_field, false) THEN 'null_field' END,
        CASE WHEN m.cuantia IS NULL OR m.estado IS NULL THEN 'null_history' END,
        CASE WHEN rep.rid IS NOT NULL THEN 'repeated_entry' END,
        CASE WHEN coalesce(f.unknown_state, false) THEN 'unknown_state' END,
        CASE WHEN coalesce(f.unsorted, false) THEN 'unsorted' END
    ] IF x IS NOT NULL] AS problems
    FROM m LEFT JOIN flags f ON f.rid = m.rid LEFT JOIN rep ON rep.rid = m.rid)
SELECT ref, problems FROM p WHERE len(problems) > 0
