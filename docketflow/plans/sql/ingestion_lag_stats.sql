-- Per UTC ingestion date: state entries and their delivery delay in seconds.
WITH l AS (SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingest_date,
                  (epoch_us(ingestion_timestamp) - epoch_us(u.x."timestamp")) / 1e6 AS lag
           FROM (SELECT ingestion_timestamp, UNNEST(estado) AS x FROM staged_updates) AS u
           WHERE u.x."timestamp" IS NOT NULL)
SELECT ingest_date, count(*) AS n_entries, min(lag) AS min_lag_s, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS n_late
FROM l GROUP BY 1
