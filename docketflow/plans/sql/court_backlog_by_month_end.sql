-- Per court and UTC month end: rows opened before the next month and not closed by then.
WITH finals AS (SELECT DISTINCT flow, to_state AS s FROM workflow_rules w
                WHERE NOT EXISTS (SELECT 1 FROM workflow_rules x WHERE x.flow = w.flow AND x.from_state = w.to_state)),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, estado,
                          CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
life AS (SELECT rid, any_value(juzgado) AS juzgado, min(u.x."timestamp") AS opened, max(u.x."timestamp") AS last,
                min(u.x."timestamp") FILTER (WHERE (u.flow, u.x.estado) IN (SELECT (flow, s) FROM finals)) AS closed
         FROM (SELECT rid, juzgado, flow, UNNEST(estado) AS x FROM m) AS u
         WHERE u.x."timestamp" IS NOT NULL GROUP BY rid),
b AS (SELECT date_trunc('month', timezone('UTC', min(opened))) AS lo, date_trunc('month', timezone('UTC', max(last))) AS hi FROM life),
months AS (SELECT CAST(t.mo AS DATE) AS month, timezone('UTC', t.mo + INTERVAL 1 MONTH) AS boundary
           FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS t(mo))
SELECT life.juzgado, months.month, count(*) AS n_open
FROM months JOIN life ON life.opened < months.boundary AND (life.closed IS NULL OR life.closed >= months.boundary)
GROUP BY 1, 2
