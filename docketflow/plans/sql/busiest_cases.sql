-- Staged refs ranked by rows (ties share a rank), keeping ranks up to 10.
WITH c AS (SELECT ref, count(*) AS n_rows, CAST(sum(len(estado)) AS BIGINT) AS n_state_entries,
                  CAST(sum(len(cuantia)) AS BIGINT) AS n_amount_entries FROM staged_updates GROUP BY ref),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
