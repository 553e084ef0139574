-- Consecutive (state, next state) pairs per procedure, with the refs showing them.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, procedimiento, estado FROM case_master),
e AS (SELECT rid, ref, procedimiento, u.x.estado AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, ref, procedimiento, UNNEST(estado) AS x FROM m) AS u),
p AS (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY pos) AS prev FROM e)
SELECT procedimiento, prev AS from_state, v AS to_state, count(*) AS n_transitions, count(DISTINCT ref) AS n_refs
FROM p WHERE pos > 1 GROUP BY 1, 2, 3
