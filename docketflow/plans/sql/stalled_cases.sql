-- Open or appealable rows whose newest state timestamp is over 90 days before the newest state time overall.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, juzgado, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
ls AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
lc AS (SELECT rid, max(u.x."timestamp") AS last_change_at FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u GROUP BY rid),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL),
leaving AS (SELECT flow, from_state AS s, count(*) AS n FROM workflow_rules WHERE from_state IS NOT NULL GROUP BY 1, 2),
c AS (SELECT m.ref, m.juzgado, ls.v AS estado, lc.last_change_at,
             (epoch_us((SELECT max(u.x."timestamp") FROM (SELECT UNNEST(estado) AS x FROM case_master) AS u))
              - epoch_us(lc.last_change_at)) / 86400000000.0 AS idle_days
      FROM m
      JOIN ls ON ls.rid = m.rid AND ls.k = 1 AND ls.v IS NOT NULL
      JOIN lc ON lc.rid = m.rid AND lc.last_change_at IS NOT NULL
      JOIN known ON known.flow = m.flow AND known.s = ls.v
      JOIN leaving ON leaving.flow = m.flow AND leaving.s = ls.v)
SELECT * FROM c WHERE idle_days > 90
