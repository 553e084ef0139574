-- State entries per UTC day and state.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', u.x."timestamp"))) AS period, u.x.estado AS estado, count(*) AS n_steps
FROM (SELECT UNNEST(estado) AS x FROM case_master) AS u
WHERE u.x."timestamp" IS NOT NULL
GROUP BY 1, 2
