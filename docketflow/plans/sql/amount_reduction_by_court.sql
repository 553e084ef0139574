-- Per court: rows with amounts, sums of first and last non-null amounts, and the reduction.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, cuantia FROM case_master),
a AS (SELECT rid, u.x.importe AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.importe ASC) AS f,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" DESC NULLS LAST, u.x.importe DESC) AS l
      FROM (SELECT rid, UNNEST(cuantia) AS x FROM m) AS u WHERE u.x.importe IS NOT NULL),
c AS (SELECT m.juzgado, fi.v AS initial, la.v AS current
      FROM m JOIN a AS fi ON fi.rid = m.rid AND fi.f = 1 JOIN a AS la ON la.rid = m.rid AND la.l = 1),
g AS (SELECT juzgado, count(*) AS n_with_amounts, sum(initial) AS initial_total, sum(current) AS current_total FROM c GROUP BY 1)
SELECT juzgado, n_with_amounts, initial_total, current_total, initial_total - current_total AS reduction,
       CASE WHEN initial_total <> 0 THEN (initial_total - current_total) / initial_total END AS reduction_share
FROM g
