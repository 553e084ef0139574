-- Master after folding in all staged updates: matched rows get the distinct
-- (value, timestamp) pairs of stored and staged entries in history order.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM case_master),
hit AS (SELECT rid FROM m WHERE ref IN (SELECT ref FROM staged_updates)),
est AS (
    SELECT rid, u.e.estado AS v, u.e."timestamp" AS ts
    FROM (SELECT rid, UNNEST(estado) AS e FROM m WHERE rid IN (SELECT rid FROM hit)) AS u
    UNION
    SELECT m.rid, u.e.estado, u.e."timestamp"
    FROM (SELECT ref, UNNEST(estado) AS e FROM staged_updates) AS u JOIN m ON m.ref = u.ref
),
amt AS (
    SELECT rid, u.e.importe AS v, u.e."timestamp" AS ts
    FROM (SELECT rid, UNNEST(cuantia) AS e FROM m WHERE rid IN (SELECT rid FROM hit)) AS u
    UNION
    SELECT m.rid, u.e.importe, u.e."timestamp"
    FROM (SELECT ref, UNNEST(cuantia) AS e FROM staged_updates) AS u JOIN m ON m.ref = u.ref
),
est_arr AS (
    SELECT rid, list({'estado': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr
    FROM est GROUP BY rid
),
amt_arr AS (
    SELECT rid, list({'importe': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr
    FROM amt GROUP BY rid
)
SELECT m.ref, m.procedimiento, m.juzgado,
       CASE WHEN hit.rid IS NULL THEN m.cuantia ELSE coalesce(amt_arr.arr, []) END AS cuantia,
       CASE WHEN hit.rid IS NULL THEN m.estado ELSE coalesce(est_arr.arr, []) END AS estado,
       m.fecha_creacion
FROM m
LEFT JOIN hit ON hit.rid = m.rid
LEFT JOIN est_arr ON est_arr.rid = m.rid
LEFT JOIN amt_arr ON amt_arr.rid = m.rid
