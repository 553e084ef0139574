-- Per (procedure, state): entries, rows whose latest state it is, and rank by entries.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, estado FROM case_master),
e AS (SELECT rid, procedimiento, u.x.estado AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.estado DESC NULLS LAST) AS k
      FROM (SELECT rid, procedimiento, UNNEST(estado) AS x FROM m) AS u),
ent AS (SELECT procedimiento, v, count(*) AS n_entries FROM e GROUP BY 1, 2),
cur AS (SELECT procedimiento, v, count(*) AS n_current FROM e WHERE k = 1 GROUP BY 1, 2)
SELECT ent.procedimiento, ent.v AS estado, ent.n_entries, coalesce(cur.n_current, 0) AS n_current,
       CAST(rank() OVER (PARTITION BY ent.procedimiento ORDER BY ent.n_entries DESC) AS INTEGER) AS rank
FROM ent LEFT JOIN cur ON cur.procedimiento IS NOT DISTINCT FROM ent.procedimiento AND cur.v IS NOT DISTINCT FROM ent.v
