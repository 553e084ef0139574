-- Per UTC day from the first opening to the last state entry: openings, closings and open rows.
WITH finals AS (SELECT DISTINCT flow, to_state AS s FROM workflow_rules w
                WHERE NOT EXISTS (SELECT 1 FROM workflow_rules x WHERE x.flow = w.flow AND x.from_state = w.to_state)),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, estado,
                          CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
e AS (SELECT rid, flow, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, flow, UNNEST(estado) AS x FROM m) AS u
      WHERE u.x."timestamp" IS NOT NULL),
life AS (SELECT rid, CAST(timezone('UTC', min(ts)) AS DATE) AS o,
                CAST(timezone('UTC', min(ts) FILTER (WHERE (flow, v) IN (SELECT (flow, s) FROM finals))) AS DATE) AS c,
                CAST(timezone('UTC', max(ts)) AS DATE) AS l
         FROM e GROUP BY rid),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(o) FROM life), (SELECT max(l) FROM life) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
opened AS (SELECT o AS day, count(*) AS n FROM life GROUP BY 1),
closed AS (SELECT c AS day, count(*) AS n FROM life WHERE c IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(opened.n, 0) AS n_opened, coalesce(closed.n, 0) AS n_closed,
       CAST(sum(coalesce(opened.n, 0) - coalesce(closed.n, 0)) OVER (ORDER BY days.day) AS BIGINT) AS n_open
FROM days LEFT JOIN opened ON opened.day = days.day LEFT JOIN closed ON closed.day = days.day
