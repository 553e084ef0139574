-- Staged refs absent from master, with their rows, entries and ingestion range.
SELECT ref, count(*) AS n_rows, CAST(sum(len(estado)) AS BIGINT) AS n_state_entries,
       CAST(sum(len(cuantia)) AS BIGINT) AS n_amount_entries,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM staged_updates WHERE ref NOT IN (SELECT ref FROM case_master)
GROUP BY ref
