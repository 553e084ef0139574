-- Rows closing (first timestamped entry in a final state of their flow) per court and UTC month.
WITH finals AS (SELECT DISTINCT flow, to_state AS s FROM workflow_rules w
                WHERE NOT EXISTS (SELECT 1 FROM workflow_rules x WHERE x.flow = w.flow AND x.from_state = w.to_state)),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, estado,
                          CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
c AS (SELECT u.rid, any_value(u.juzgado) AS juzgado, min(u.x."timestamp") AS closed
      FROM (SELECT rid, juzgado, flow, UNNEST(estado) AS x FROM m) AS u
      JOIN finals ON finals.flow = u.flow AND finals.s = u.x.estado
      WHERE u.x."timestamp" IS NOT NULL GROUP BY u.rid)
SELECT juzgado, CAST(date_trunc('month', timezone('UTC', closed)) AS DATE) AS month, count(*) AS n_closed
FROM c GROUP BY 1, 2
