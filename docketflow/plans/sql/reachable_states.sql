-- Per procedure: pairs of states joined by one or more observed consecutive transitions, with the fewest hops.
WITH RECURSIVE m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, estado FROM case_master),
e AS (SELECT rid, procedimiento, u.x.estado AS v,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, procedimiento, UNNEST(estado) AS x FROM m) AS u),
edges AS (SELECT DISTINCT a.procedimiento AS p, a.v AS f, b.v AS t
          FROM e AS a JOIN e AS b ON b.rid = a.rid AND b.pos = a.pos + 1),
n_states AS (SELECT count(*) AS n FROM (SELECT DISTINCT p, f FROM edges UNION SELECT DISTINCT p, t FROM edges)),
walk(p, f, t, h) AS (
    SELECT p, f, t, 1 FROM edges
    UNION
    SELECT w.p, w.f, x.t, w.h + 1
    FROM walk AS w JOIN edges AS x ON x.p IS NOT DISTINCT FROM w.p AND x.f IS NOT DISTINCT FROM w.t
    WHERE w.h < (SELECT n FROM n_states)
)
SELECT p AS procedimiento, f AS from_state, t AS to_state, CAST(min(h) AS INTEGER) AS min_hops
FROM walk GROUP BY 1, 2, 3
