-- Per master row with staged rows: history sizes before and after the merge, and whether it changes.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM case_master WHERE ref IN (SELECT ref FROM staged_updates)),
est AS (
    SELECT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u
    UNION
    SELECT m.rid, u.x.estado, u.x."timestamp" FROM (SELECT ref, UNNEST(estado) AS x FROM staged_updates) AS u JOIN m ON m.ref = u.ref
),
amt AS (
    SELECT rid, u.x.importe AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u
    UNION
    SELECT m.rid, u.x.importe, u.x."timestamp" FROM (SELECT ref, UNNEST(cuantia) AS x FROM staged_updates) AS u JOIN m ON m.ref = u.ref
),
ea AS (SELECT rid, list({'estado': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr FROM est GROUP BY rid),
aa AS (SELECT rid, list({'importe': v, 'timestamp': ts} ORDER BY ts ASC NULLS FIRST, v ASC NULLS FIRST) AS arr FROM amt GROUP BY rid)
SELECT m.ref,
       CAST(coalesce(len(m.estado), 0) AS BIGINT) AS states_before,
       CAST(coalesce(len(ea.arr), 0) AS BIGINT) AS states_after,
       CAST(coalesce(len(m.cuantia), 0) AS BIGINT) AS amounts_before,
       CAST(coalesce(len(aa.arr), 0) AS BIGINT) AS amounts_after,
       NOT (coalesce(m.estado, []) IS NOT DISTINCT FROM coalesce(ea.arr, [])
            AND coalesce(m.cuantia, []) IS NOT DISTINCT FROM coalesce(aa.arr, [])) AS changed
FROM m LEFT JOIN ea ON ea.rid = m.rid LEFT JOIN aa ON aa.rid = m.rid
