-- Distinct ordered state sequences per procedure with their counts and shares.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, estado FROM case_master),
e AS (SELECT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
paths AS (SELECT rid, list(v ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS path FROM e GROUP BY rid),
c AS (SELECT m.procedimiento, coalesce(paths.path, []) AS path FROM m LEFT JOIN paths ON paths.rid = m.rid)
SELECT procedimiento, path, count(*) AS n_cases, count(*) / sum(count(*)) OVER (PARTITION BY procedimiento) AS share
FROM c GROUP BY procedimiento, path
