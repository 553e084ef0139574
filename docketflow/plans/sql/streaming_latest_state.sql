-- Per staged ref: latest timestamped state entry (ties by estado, last wins) and its row count.
WITH e AS (SELECT ref, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT ref, UNNEST(estado) AS x FROM staged_updates) AS u
           WHERE u.x."timestamp" IS NOT NULL),
l AS (SELECT ref, v, ts, row_number() OVER (PARTITION BY ref ORDER BY ts DESC, v DESC NULLS LAST) AS k FROM e),
n AS (SELECT ref, count(*) AS n_rows FROM staged_updates GROUP BY ref)
SELECT n.ref, l.v AS last_estado, l.ts AS last_state_at, n.n_rows
FROM n LEFT JOIN l ON l.ref = n.ref AND l.k = 1
