-- Every non-null amount with its change from the previous one and a verdict.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, cuantia FROM case_master),
e AS (SELECT rid, ref, u.x.importe AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.importe ASC) AS pos
      FROM (SELECT rid, ref, UNNEST(cuantia) AS x FROM m) AS u WHERE u.x.importe IS NOT NULL),
d AS (SELECT *, v - lag(v) OVER (PARTITION BY rid ORDER BY pos) AS delta FROM e)
SELECT ref, CAST(pos AS INTEGER) AS pos, v AS importe, delta,
       CASE WHEN v < 0 THEN 'negative' WHEN delta > 0 THEN 'increase' WHEN delta < -500 THEN 'excess_drop' ELSE 'ok' END AS verdict
FROM d
