-- State and amount of every master row as of the newest state timestamp (entries after it ignored).
WITH cutoff AS (SELECT max(u.x."timestamp") AS t FROM (SELECT UNNEST(estado) AS x FROM case_master) AS u),
m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, procedimiento, estado, cuantia FROM case_master),
es AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u WHERE u.x."timestamp" <= (SELECT t FROM cutoff)),
am AS (SELECT rid, u.x.importe AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC, u.x.importe DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u WHERE u.x."timestamp" <= (SELECT t FROM cutoff))
SELECT m.ref, m.procedimiento, es.v AS estado_at, am.v AS cuantia_at
FROM m LEFT JOIN es ON es.rid = m.rid AND es.k = 1 LEFT JOIN am ON am.rid = m.rid AND am.k = 1
