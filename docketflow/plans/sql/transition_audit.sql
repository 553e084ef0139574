-- Verdict of every state entry against the previous entry and the rules of the row's flow.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
e AS (SELECT rid, ref, flow, u.x.estado AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, ref, flow, UNNEST(estado) AS x FROM m) AS u),
p AS (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY pos) AS prev FROM e),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL)
SELECT p.ref, CAST(p.pos AS INTEGER) AS pos, p.prev AS from_state, p.v AS to_state,
       CASE WHEN p.v IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.flow = p.flow AND k.s = p.v) THEN 'unknown_state'
            WHEN p.v = p.prev THEN 'repeat'
            WHEN EXISTS (SELECT 1 FROM workflow_rules w WHERE w.flow = p.flow AND w.from_state IS NOT DISTINCT FROM p.prev AND w.to_state = p.v) THEN 'ok'
            ELSE 'illegal' END AS verdict
FROM p
