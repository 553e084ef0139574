-- Expected further steps per master row: the sum over all rule walks from its current state of
-- the product of their probabilities (a null state starts from the start rule).
WITH RECURSIVE walks(flow, origin, at_state, w) AS (
    SELECT flow, from_state, to_state, p FROM workflow_rules
    UNION ALL
    SELECT walks.flow, walks.origin, r.to_state, walks.w * r.p
    FROM walks JOIN workflow_rules r ON r.flow = walks.flow AND r.from_state = walks.at_state
),
e AS (SELECT flow, origin, sum(w) AS e FROM walks GROUP BY 1, 2),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado,
                          CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
ls AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
cur AS (SELECT m.rid, m.ref, m.flow, ls.v AS cur FROM m LEFT JOIN ls ON ls.rid = m.rid AND ls.k = 1),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL)
SELECT cur.ref, cur.cur AS estado, coalesce(e.e, 0.0) AS expected_steps
FROM cur
LEFT JOIN e ON e.flow = cur.flow AND e.origin IS NOT DISTINCT FROM cur.cur
WHERE cur.cur IS NULL OR EXISTS (SELECT 1 FROM known WHERE known.flow = cur.flow AND known.s = cur.cur)
