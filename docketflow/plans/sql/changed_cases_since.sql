-- Master refs with staged rows ingested after the midpoint of the ingestion period.
WITH b AS (SELECT min(ingestion_timestamp) + (max(ingestion_timestamp) - min(ingestion_timestamp)) / 2 AS since FROM staged_updates)
SELECT ref, count(*) AS n_new_rows, min(ingestion_timestamp) AS first_new_ingested, max(ingestion_timestamp) AS last_new_ingested
FROM staged_updates
WHERE ingestion_timestamp > (SELECT since FROM b) AND ref IN (SELECT ref FROM case_master)
GROUP BY ref
