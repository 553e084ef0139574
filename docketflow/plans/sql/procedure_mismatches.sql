-- Master rows whose states include ones only the other flow's rules name.
WITH m AS MATERIALIZED (SELECT row_number() OVER () AS rid, ref, procedimiento, estado,
                               CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow FROM case_master),
known AS (SELECT DISTINCT flow, s FROM (SELECT flow, from_state AS s FROM workflow_rules UNION ALL SELECT flow, to_state FROM workflow_rules) WHERE s IS NOT NULL),
e AS (SELECT DISTINCT rid, u.x.estado AS v FROM (SELECT rid, UNNEST(estado) AS x FROM m) AS u WHERE u.x.estado IS NOT NULL),
f AS (SELECT e.rid, list_sort(list(e.v)) AS foreign_states FROM e JOIN m ON m.rid = e.rid
      WHERE e.v IN (SELECT s FROM known) AND NOT EXISTS (SELECT 1 FROM known k WHERE k.flow = m.flow AND k.s = e.v)
      GROUP BY e.rid)
SELECT m.ref, m.procedimiento, m.flow, f.foreign_states FROM m JOIN f ON f.rid = m.rid
