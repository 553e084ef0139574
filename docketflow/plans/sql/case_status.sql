-- Status of every master row from its latest state and the rules of its flow.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
r AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
      FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
cur AS (SELECT m.rid, m.ref, m.flow, r.v AS cur FROM m LEFT JOIN r ON r.rid = m.rid AND r.k = 1),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL),
leaving AS (SELECT flow, from_state AS s, count(*) AS n, sum(p) AS p FROM workflow_rules WHERE from_state IS NOT NULL GROUP BY 1, 2)
SELECT cur.ref,
       CASE WHEN cur.cur IS NULL THEN 'not_started'
            WHEN known.s IS NULL THEN 'unknown_state'
            WHEN leaving.n IS NULL THEN 'closed'
            WHEN leaving.p < 1 - 1e-9 THEN 'appealable'
            ELSE 'open' END AS status
FROM cur
LEFT JOIN known ON known.flow = cur.flow AND known.s = cur.cur
LEFT JOIN leaving ON leaving.flow = cur.flow AND leaving.s = cur.cur
