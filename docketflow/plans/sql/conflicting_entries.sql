-- Instants at which a ref's pooled master and staged entries hold two or more distinct values.
WITH pooled AS (
    SELECT DISTINCT ref, 'estado' AS history, u.x."timestamp" AS ts, u.x.estado AS s, CAST(NULL AS DOUBLE) AS d
    FROM (SELECT ref, UNNEST(estado) AS x FROM case_master UNION ALL SELECT ref, UNNEST(estado) FROM staged_updates) AS u
    UNION
    SELECT DISTINCT ref, 'cuantia', u.x."timestamp", NULL, u.x.importe
    FROM (SELECT ref, UNNEST(cuantia) AS x FROM case_master UNION ALL SELECT ref, UNNEST(cuantia) FROM staged_updates) AS u
)
SELECT ref, history, ts AS "timestamp", count(*) AS n_values,
       list_sort(list(CASE WHEN history = 'estado' THEN s ELSE CAST(d AS VARCHAR) END)
                 FILTER (WHERE s IS NOT NULL OR d IS NOT NULL)) AS values_text
FROM pooled WHERE ts IS NOT NULL
GROUP BY ref, history, ts HAVING count(*) >= 2
