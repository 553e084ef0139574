-- State entries per UTC event hour and state, every staged row counted.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', u.x."timestamp"))) AS hour, u.x.estado AS estado, count(*) AS n_entries
FROM (SELECT UNNEST(estado) AS x FROM staged_updates) AS u
WHERE u.x."timestamp" IS NOT NULL
GROUP BY 1, 2
