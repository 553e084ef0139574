-- Master rows per procedure value and their share of all rows.
SELECT procedimiento, count(*) AS n_cases, count(*) / sum(count(*)) OVER () AS share
FROM case_master GROUP BY procedimiento
