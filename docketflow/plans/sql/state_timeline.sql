-- Every state entry as an interval until the next entry of its row.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, estado FROM case_master),
e AS (SELECT rid, ref, u.x.estado AS v, u.x."timestamp" AS ts,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, ref, UNNEST(estado) AS x FROM m) AS u)
SELECT ref, CAST(pos AS INTEGER) AS pos, v AS estado, ts AS entered_at,
       lead(ts) OVER (PARTITION BY rid ORDER BY pos) AS left_at
FROM e
