-- Rows per state at the end of every UTC month of the state-timestamp range.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, estado FROM case_master),
e AS (SELECT rid, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u
      WHERE u.x."timestamp" IS NOT NULL),
b AS (SELECT date_trunc('month', timezone('UTC', min(ts))) AS lo, date_trunc('month', timezone('UTC', max(ts))) AS hi FROM e),
months AS (SELECT CAST(t.mo AS DATE) AS month, timezone('UTC', t.mo + INTERVAL 1 MONTH) AS boundary
           FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS t(mo)),
st AS (SELECT months.month, e.rid, e.v,
              row_number() OVER (PARTITION BY months.month, e.rid ORDER BY e.ts DESC, e.v DESC NULLS LAST) AS k
       FROM months JOIN e ON e.ts < months.boundary)
SELECT month, v AS estado, count(*) AS n_cases FROM st WHERE k = 1 GROUP BY 1, 2
