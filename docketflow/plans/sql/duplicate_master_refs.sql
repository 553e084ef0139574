-- Refs on two or more master rows: row count, distinct whole rows, distinct courts.
SELECT ref, count(*) AS n_rows,
       count(DISTINCT {'p': procedimiento, 'j': juzgado, 'c': cuantia, 'e': estado, 'f': fecha_creacion}) AS n_versions,
       coalesce(list_sort(list_distinct(list(juzgado) FILTER (WHERE juzgado IS NOT NULL))), []) AS courts
FROM case_master GROUP BY ref HAVING count(*) > 1
