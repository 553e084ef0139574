-- Per procedure and UTC month end: cases with a claim and the sum of their latest amounts before the next month.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, cuantia FROM case_master),
e AS (SELECT rid, procedimiento, u.x.importe AS v, u.x."timestamp" AS ts FROM (SELECT rid, procedimiento, UNNEST(cuantia) AS x FROM m) AS u
      WHERE u.x."timestamp" IS NOT NULL AND u.x.importe IS NOT NULL),
b AS (SELECT date_trunc('month', timezone('UTC', min(ts))) AS lo, date_trunc('month', timezone('UTC', max(ts))) AS hi FROM e),
months AS (SELECT CAST(t.mo AS DATE) AS month, timezone('UTC', t.mo + INTERVAL 1 MONTH) AS boundary
           FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS t(mo)),
st AS (SELECT months.month, e.rid, e.procedimiento, e.v,
              row_number() OVER (PARTITION BY months.month, e.rid ORDER BY e.ts DESC, e.v DESC) AS k
       FROM months JOIN e ON e.ts < months.boundary)
SELECT month, procedimiento, count(*) AS n_cases, sum(v) AS claimed FROM st WHERE k = 1 GROUP BY 1, 2
