-- needs: snap_resolved, snap_candidates, approved_scenarios
WITH sc AS (
  SELECT r.* FROM snap_resolved r
  WHERE r.modelid = 'FA_FIN' AND r.route = 'current'
    AND EXISTS (SELECT 1 FROM entity_current e
                WHERE TRY_CAST(regexp_extract(e.entityid, $int_re, 1) AS BIGINT) = r.entityid AND e.versionid_ = r.entityversion)
), cp AS (
  SELECT sc.approveid, sc.entityid, max(ap.nextreviewdate) AS nextreviewdate
  FROM sc JOIN approved_scenarios ap
    ON TRY_CAST(regexp_extract(ap.entityid, $int_re, 1) AS BIGINT) = sc.entityid AND ap.financialcontext = sc.financialcontext
   AND ap.approveddate = sc.approveddate
  GROUP BY sc.approveid, sc.entityid
)
SELECT DISTINCT ON (c.approveid, sc.entityid, c.statementid, s.pkid_)
       c.approveid, c.statementid, c.candidate_rank, s.pkid_, s.versionid_, s.statementyear,
       s.salesrevenues, s.totalassets, cp.nextreviewdate, sc.entityid
FROM snap_candidates c
JOIN sc ON sc.approveid = c.approveid AND sc.entityid = c.entityid
JOIN statement_current s
  ON TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) = sc.entityid AND s.financialid = c.financialid AND s.statementid = c.statementid
JOIN cp ON cp.approveid = c.approveid AND cp.entityid = sc.entityid
WHERE s.sourcepopulateddate_ <= sc.sourcepopulateddate_
ORDER BY c.approveid, sc.entityid, c.statementid, s.pkid_, s.sourcepopulateddate_ DESC, s.versionid_ DESC,
         s.salesrevenues DESC NULLS LAST, s.totalassets DESC NULLS LAST, s.statementyear DESC NULLS LAST
