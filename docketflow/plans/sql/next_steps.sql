-- Rules of each master row's flow leaving its latest state (null state: the start rule).
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
r AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
      FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
cur AS (SELECT m.rid, m.ref, m.flow, r.v AS cur FROM m LEFT JOIN r ON r.rid = m.rid AND r.k = 1)
SELECT cur.ref, cur.cur AS estado, w.to_state, w.p
FROM cur JOIN workflow_rules w ON w.flow = cur.flow AND w.from_state IS NOT DISTINCT FROM cur.cur
