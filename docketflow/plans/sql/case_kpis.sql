-- One row: rows, open rows, rows with a 'Recurso' entry, sums of first and last amounts.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, estado, cuantia,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
ls AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
la AS (SELECT rid, u.x.importe AS v,
              row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.importe DESC NULLS LAST) AS k,
              row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.importe ASC NULLS FIRST) AS f
       FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL),
leaving AS (SELECT flow, from_state AS s, count(*) AS n, sum(p) AS p FROM workflow_rules WHERE from_state IS NOT NULL GROUP BY 1, 2),
appealed AS (SELECT DISTINCT rid FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u WHERE u.x.estado = 'Recurso')
SELECT count(*) AS n_cases,
       count(*) FILTER (WHERE ls.v IS NOT NULL AND known.s IS NOT NULL AND leaving.n IS NOT NULL AND leaving.p >= 1 - 1e-9) AS n_open,
       count(appealed.rid) AS n_appealed,
       sum(fa.v) AS initial_amount,
       sum(la.v) AS current_amount
FROM m
LEFT JOIN ls ON ls.rid = m.rid AND ls.k = 1
LEFT JOIN la ON la.rid = m.rid AND la.k = 1
LEFT JOIN la AS fa ON fa.rid = m.rid AND fa.f = 1
LEFT JOIN known ON known.flow = m.flow AND known.s = ls.v
LEFT JOIN leaving ON leaving.flow = m.flow AND leaving.s = ls.v
LEFT JOIN appealed ON appealed.rid = m.rid
