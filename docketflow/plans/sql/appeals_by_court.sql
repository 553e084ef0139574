-- Per court: rows, rows with a 'Sentencia' entry, rows with a 'Recurso' entry, and their ratio.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, juzgado, estado FROM case_master),
flags AS (SELECT rid, bool_or(u.x.estado = 'Sentencia') AS s, bool_or(u.x.estado = 'Recurso') AS r
          FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u GROUP BY rid),
g AS (SELECT m.juzgado, count(*) AS n_cases, count(*) FILTER (WHERE flags.s) AS n_sentenced,
             count(*) FILTER (WHERE flags.r) AS n_appealed
      FROM m LEFT JOIN flags ON flags.rid = m.rid GROUP BY m.juzgado)
SELECT juzgado, n_cases, n_sentenced, n_appealed, CASE WHEN n_sentenced > 0 THEN n_appealed / n_sentenced END AS appeal_rate
FROM g
