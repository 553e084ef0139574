-- Per rule: observed transitions (or starts), over entries into its from_state (or started histories).
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
e AS (SELECT rid, flow, u.x.estado AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, flow, UNNEST(estado) AS x FROM m) AS u),
p AS (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY pos) AS prev FROM e),
counts AS (
    SELECT w.flow, w.from_state, w.to_state, w.p,
           CASE WHEN w.from_state IS NULL THEN (SELECT count(*) FROM p WHERE p.flow = w.flow AND p.pos = 1 AND p.v = w.to_state)
                ELSE (SELECT count(*) FROM p WHERE p.flow = w.flow AND p.pos > 1 AND p.prev = w.from_state AND p.v = w.to_state) END AS n,
           CASE WHEN w.from_state IS NULL THEN (SELECT count(*) FROM p WHERE p.flow = w.flow AND p.pos = 1)
                ELSE (SELECT count(*) FROM p WHERE p.flow = w.flow AND p.v = w.from_state) END AS d
    FROM workflow_rules w
)
SELECT flow, from_state, to_state, CAST(n AS BIGINT) AS n, CASE WHEN d > 0 THEN n / d END AS observed, p
FROM counts
