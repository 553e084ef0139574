-- Each master row's last state entry by (timestamp, estado), nulls first.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado FROM case_master),
e AS (SELECT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u),
r AS (SELECT rid, v, ts, row_number() OVER (PARTITION BY rid ORDER BY ts DESC NULLS LAST, v DESC NULLS LAST) AS k FROM e)
SELECT m.ref, r.v AS last_estado, r.ts AS last_state_at
FROM m LEFT JOIN r ON r.rid = m.rid AND r.k = 1
