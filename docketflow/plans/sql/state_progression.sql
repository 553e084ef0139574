-- Per (procedure, state): rows that ever reached the state, over all rows of the procedure.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, estado FROM case_master),
reached AS (SELECT DISTINCT rid, procedimiento, u.x.estado AS v FROM (SELECT rid, procedimiento, UNNEST(estado) AS x FROM m) AS u),
tot AS (SELECT procedimiento, count(*) AS n FROM m GROUP BY 1)
SELECT r.procedimiento, r.v AS estado, count(*) AS n_reached, count(*) / any_value(tot.n) AS share
FROM reached r JOIN tot ON tot.procedimiento IS NOT DISTINCT FROM r.procedimiento
GROUP BY r.procedimiento, r.v
