-- Latest state of every master row once staged entries of its ref are added, counted per state.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado FROM case_master),
e AS (
    SELECT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u
    UNION ALL
    SELECT m.rid, u.x.estado, u.x."timestamp" FROM (SELECT ref, UNNEST(estado) AS x FROM staged_updates) AS u JOIN m ON m.ref = u.ref
),
r AS (SELECT rid, v, row_number() OVER (PARTITION BY rid ORDER BY ts DESC NULLS LAST, v DESC NULLS LAST) AS k FROM e)
SELECT r.v AS estado, count(*) AS n_cases
FROM m LEFT JOIN r ON r.rid = m.rid AND r.k = 1
GROUP BY r.v
