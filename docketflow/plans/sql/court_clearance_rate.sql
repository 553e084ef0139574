-- Per court and UTC month: rows opening, rows closing (first final state of their flow) and their ratio.
WITH finals AS (SELECT DISTINCT flow, to_state AS s FROM workflow_rules w
                WHERE NOT EXISTS (SELECT 1 FROM workflow_rules x WHERE x.flow = w.flow AND x.from_state = w.to_state)),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, estado,
                          CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
e AS (SELECT rid, any_value(juzgado) AS juzgado,
             min(u.x."timestamp") AS opened,
             min(u.x."timestamp") FILTER (WHERE (u.flow, u.x.estado) IN (SELECT (flow, s) FROM finals)) AS closed
      FROM (SELECT rid, juzgado, flow, UNNEST(estado) AS x FROM m) AS u
      WHERE u.x."timestamp" IS NOT NULL GROUP BY rid),
o AS (SELECT juzgado, CAST(date_trunc('month', timezone('UTC', opened)) AS DATE) AS month, count(*) AS n FROM e GROUP BY 1, 2),
c AS (SELECT juzgado, CAST(date_trunc('month', timezone('UTC', closed)) AS DATE) AS month, count(*) AS n FROM e
      WHERE closed IS NOT NULL GROUP BY 1, 2)
SELECT CASE WHEN o.month IS NOT NULL THEN o.juzgado ELSE c.juzgado END AS juzgado, coalesce(o.month, c.month) AS month,
       coalesce(o.n, 0) AS n_opened, coalesce(c.n, 0) AS n_closed,
       CASE WHEN coalesce(o.n, 0) > 0 THEN coalesce(c.n, 0) / o.n END AS clearance_rate
FROM o FULL OUTER JOIN c ON o.juzgado IS NOT DISTINCT FROM c.juzgado AND o.month = c.month
