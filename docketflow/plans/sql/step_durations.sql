-- Completed steps (entry followed by another, both timestamped) per procedure and state, in days.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, procedimiento, estado FROM case_master),
e AS (SELECT rid, procedimiento, u.x.estado AS v, u.x."timestamp" AS ts,
             row_number() OVER (PARTITION BY rid ORDER BY u.x."timestamp" ASC NULLS FIRST, u.x.estado ASC NULLS FIRST) AS pos
      FROM (SELECT rid, procedimiento, UNNEST(estado) AS x FROM m) AS u),
d AS (SELECT procedimiento, v, (epoch_us(lead(ts) OVER (PARTITION BY rid ORDER BY pos)) - epoch_us(ts)) / 86400000000.0 AS days FROM e)
SELECT procedimiento, v AS estado, count(*) AS n, min(days) AS min_days, avg(days) AS avg_days, max(days) AS max_days
FROM d WHERE days IS NOT NULL GROUP BY 1, 2
