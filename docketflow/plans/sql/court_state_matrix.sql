-- Master rows per (court, latest state).
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, estado FROM case_master),
ls AS (SELECT rid, u.x.estado AS v, row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
       FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u)
SELECT m.juzgado, ls.v AS estado, count(*) AS n_cases
FROM m LEFT JOIN ls ON ls.rid = m.rid AND ls.k = 1
GROUP BY 1, 2
