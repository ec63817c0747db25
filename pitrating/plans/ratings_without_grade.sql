-- needs: approved_scenarios
SELECT DISTINCT ON (approveid, entity) approveid, entity AS entityid, approveddate, sourcepopulateddate_ AS loaded_at
FROM (SELECT *, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity FROM approved_scenarios)
WHERE entity IS NOT NULL
  AND sourcepopulateddate_ < (SELECT max(sourcepopulateddate_) FROM scenario) - to_days($max_days)
  AND approveid NOT IN (SELECT approveid FROM rating)
ORDER BY approveid, entity, sourcepopulateddate_, approveddate
