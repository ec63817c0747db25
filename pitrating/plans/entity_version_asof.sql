SELECT approveid, entity AS entityid, max(COALESCE(v, 0)) AS entityversion
FROM (
  SELECT b.approveid, b.entity,
    (SELECT e.versionid_ FROM entity_legacy e
     WHERE e.entityid = b.entity AND e.sourcepopulateddate_ <= b.load
     ORDER BY e.sourcepopulateddate_ DESC, e.versionid_ DESC LIMIT 1) AS v
  FROM (
    SELECT DISTINCT approveid, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity, sourcepopulateddate_ AS load
    FROM scenario
    WHERE financialcontext IS NULL OR financialcontext IN ('', '###')
  ) b
  WHERE b.entity IS NOT NULL
)
GROUP BY approveid, entity
