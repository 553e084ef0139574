-- Staged rows joined to master rows of the same ref, per court and UTC ingestion date.
SELECT m.juzgado, CAST(timezone('UTC', s.ingestion_timestamp) AS DATE) AS ingest_date, count(*) AS n_updates,
       CAST(sum(len(s.estado)) AS BIGINT) AS n_state_entries, count(DISTINCT s.ref) AS n_cases
FROM staged_updates s JOIN case_master m ON m.ref = s.ref
GROUP BY 1, 2
