-- needs: snap_resolved, snap_candidates, amounts_per_version
WITH sc AS (
  SELECT * FROM snap_resolved WHERE modelid = 'FA_FIN' AND route = 'legacy'
), cp AS (
  SELECT sc.approveid, sc.entityid, max(l.nextreviewdate) AS nextreviewdate
  FROM sc JOIN scenario_legacy l
    ON l.entityid = sc.entityid AND l.financialcontext = sc.financialcontext AND l.approveddate = sc.approveddate
  WHERE l.isdeleted_ = FALSE AND l.islatestapprovedscenario AND l.isprimary
    AND l.modelid = 'FA_FIN' AND l.approvalstatus = '2'
  GROUP BY sc.approveid, sc.entityid
)
SELECT DISTINCT ON (c.approveid, sc.entityid, c.statementid, s.pkid_)
       c.approveid, c.statementid, c.candidate_rank, s.pkid_, s.versionid_, s.statementyear,
       a.salesrevenues, a.totalassets, cp.nextreviewdate, sc.entityid
FROM snap_candidates c
JOIN sc ON sc.approveid = c.approveid AND sc.entityid = c.entityid
JOIN statement_legacy s
  ON TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) = sc.entityid AND s.financialid = c.financialid AND s.statementid = c.statementid
JOIN amounts_per_version a ON a.pkid_ = s.pkid_ AND a.versionid_ = s.versionid_
JOIN cp ON cp.approveid = c.approveid AND cp.entityid = sc.entityid
WHERE s.sourcepopulateddate_ <= sc.sourcepopulateddate_
ORDER BY c.approveid, sc.entityid, c.statementid, s.pkid_, s.sourcepopulateddate_ DESC, s.versionid_ DESC,
         s.statementyear DESC NULLS LAST
