-- needs: latest_scenario_per_entity, context_decoded
-- Selected scenarios with route, decoded context, entity version and legacy codes (helper).
WITH sel AS (
  SELECT l.*, CASE WHEN l.approveddate <= $cutover THEN 'legacy' ELSE 'current' END AS route
  FROM latest_scenario_per_entity l
), d AS (
  SELECT sel.*, c.blank, c.financialid, c.entityversion AS decoded_version, c.stmt_ids
  FROM sel LEFT JOIN context_decoded c ON c.financialcontext IS NOT DISTINCT FROM sel.financialcontext
), ev AS (
  SELECT entityid, sourcepopulateddate_ AS loaded, max(versionid_) AS versionid_
  FROM entity_legacy WHERE sourcepopulateddate_ IS NOT NULL GROUP BY entityid, sourcepopulateddate_
), v AS (
  SELECT d.*, CASE WHEN d.blank THEN COALESCE(ev.versionid_, 0) ELSE d.decoded_version END AS entityversion
  FROM d ASOF LEFT JOIN ev ON ev.entityid = d.entityid AND ev.loaded <= d.sourcepopulateddate_
), ids AS (
  SELECT DISTINCT ON (entityid, versionid_) entityid, versionid_, cdicode, gc18 FROM entity_legacy
  ORDER BY entityid, versionid_, cdicode ASC NULLS LAST, gc18 ASC NULLS LAST
)
SELECT v.*, ids.cdicode AS cdi, ids.gc18 AS afm
FROM v JOIN ids ON ids.entityid = v.entityid AND ids.versionid_ = v.entityversion
WHERE v.entityversion <> 0
