-- Master with every history de-duplicated and in (timestamp, value) order; null stays null.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM case_master),
es AS (SELECT DISTINCT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
am AS (SELECT DISTINCT rid, u.x.importe AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u),
esa AS (SELECT rid, list({'estado': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr FROM es GROUP BY rid),
ama AS (SELECT rid, list({'importe': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr FROM am GROUP BY rid)
SELECT m.ref, m.procedimiento, m.juzgado,
       CASE WHEN m.cuantia IS NULL THEN NULL ELSE coalesce(ama.arr, []) END AS cuantia,
       CASE WHEN m.estado IS NULL THEN NULL ELSE coalesce(esa.arr, []) END AS estado,
       m.fecha_creacion
FROM m LEFT JOIN esa ON esa.rid = m.rid LEFT JOIN ama ON ama.rid = m.rid
