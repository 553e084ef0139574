-- State entries older than the newest entry of the same ref in strictly earlier-ingested rows.
WITH rows AS (SELECT row_number() OVER () AS rid, ref, ingestion_timestamp AS ing, estado FROM staged_updates),
e AS (SELECT rid, ref, ing, u.x.estado AS v, u.x."timestamp" AS ts FROM (SELECT rid, ref, ing, UNNEST(estado) AS x FROM rows) AS u
      WHERE u.x."timestamp" IS NOT NULL),
mx AS (SELECT e.rid, e.v, e.ts, e.ref, e.ing,
              (SELECT max(o.ts) FROM e AS o WHERE o.ref = e.ref AND o.ing < e.ing) AS m
       FROM e)
SELECT ref, v AS estado, ts AS event_at, ing AS ingested_at, (epoch_us(m) - epoch_us(ts)) / 1e6 AS overtaken_by_s
FROM mx WHERE m > ts
