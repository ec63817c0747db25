-- needs: report_order, scenario_decoded
WITH new_statements AS (SELECT * FROM statement_legacy WHERE sourcepopulateddate_ > $earlier_run),
touched AS (
  SELECT entity FROM scenario_decoded WHERE sourcepopulateddate_ > $earlier_run OR financialid IN (SELECT financialid FROM new_statements)
  UNION SELECT entityid FROM entity_legacy WHERE sourcepopulateddate_ > $earlier_run
  UNION SELECT TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) FROM new_statements
  UNION SELECT TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) FROM statement_current WHERE sourcepopulateddate_ > $earlier_run
)
SELECT r.*, EXISTS (SELECT 1 FROM touched t WHERE t.entity = CAST(r.entityid AS BIGINT)) AS redone
FROM report_order r
