-- One row per amount entry with its position in (timestamp, importe) order.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, cuantia FROM case_master)
SELECT ref, CAST(row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.importe ASC NULLS FIRST) AS INTEGER) AS pos,
       u.x.importe AS importe, u.x."timestamp" AS "timestamp"
FROM (SELECT rid, ref, UNNEST(cuantia) AS x FROM m) AS u
