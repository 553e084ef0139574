-- Procedure, last state and last amount of every master row.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM case_master),
es AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
am AS (SELECT rid, u.x.importe AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.importe DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u)
SELECT m.ref, m.procedimiento, es.v AS last_estado, am.v AS last_cuantia
FROM m LEFT JOIN es ON es.rid = m.rid AND es.k = 1 LEFT JOIN am ON am.rid = m.rid AND am.k = 1
