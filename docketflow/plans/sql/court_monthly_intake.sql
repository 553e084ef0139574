-- Rows opening (first timestamped state) per court and UTC month.
WITH o AS (SELECT juzgado, list_min([x."timestamp" FOR x IN estado IF x."timestamp" IS NOT NULL]) AS opened FROM case_master)
SELECT juzgado, CAST(date_trunc('month', timezone('UTC', opened)) AS DATE) AS month, count(*) AS n_opened
FROM o WHERE opened IS NOT NULL GROUP BY 1, 2
