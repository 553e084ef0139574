-- One row per state entry with its position in (timestamp, estado) order.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado FROM case_master)
SELECT ref, CAST(row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS INTEGER) AS pos,
       u.x.estado AS estado, u.x."timestamp" AS "timestamp"
FROM (SELECT rid, ref, UNNEST(estado) AS x FROM m) AS u
