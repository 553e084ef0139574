-- Open or appealable rows with a timestamped state: opening time and age at the newest state time.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, procedimiento, juzgado, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
ls AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
op AS (SELECT rid, min(u.x."timestamp") AS opened_at FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u GROUP BY rid),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL),
leaving AS (SELECT flow, from_state AS s, count(*) AS n, sum(p) AS p FROM workflow_rules WHERE from_state IS NOT NULL GROUP BY 1, 2)
SELECT m.ref, m.procedimiento, m.juzgado, op.opened_at, (epoch_us((SELECT max(u.x."timestamp") FROM (SELECT UNNEST(estado) AS x FROM case_master) AS u)) - epoch_us(op.opened_at)) / 86400000000.0 AS age_days
FROM m
JOIN ls ON ls.rid = m.rid AND ls.k = 1 AND ls.v IS NOT NULL
JOIN op ON op.rid = m.rid AND op.opened_at IS NOT NULL
JOIN known ON known.flow = m.flow AND known.s = ls.v
JOIN leaving ON leaving.flow = m.flow AND leaving.s = ls.v
