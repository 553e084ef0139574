-- Refs with staged rows stored more than once, comparing ref and both lists.
WITH c AS (SELECT ref, cuantia, estado, count(*) AS n FROM staged_updates GROUP BY ref, cuantia, estado)
SELECT ref, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM c GROUP BY ref HAVING sum(n) > count(*)
