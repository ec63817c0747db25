-- needs: snap_resolved, snap_candidates, first_available_statement
WITH versions AS (
  SELECT 'legacy' AS route, TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AS entity, s.financialid,
         s.statementid, s.sourcepopulateddate_ AS loaded,
         EXISTS (SELECT 1 FROM amounts_legacy a WHERE a.pkid_ = s.pkid_ AND a.versionid_ = s.versionid_) AS figures
  FROM statement_legacy s
  UNION ALL
  SELECT 'current', TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT), financialid, statementid,
         sourcepopulateddate_, TRUE
  FROM statement_current
)
SELECT c.approveid, c.entityid, r.route, c.statementid, c.candidate_rank,
  CASE
    WHEN EXISTS (SELECT 1 FROM first_available_statement f WHERE f.approveid = c.approveid AND f.entityid = c.entityid
                 AND f.statementid = c.statementid) THEN 'used'
    WHEN EXISTS (SELECT 1 FROM first_available_statement f WHERE f.approveid = c.approveid AND f.entityid = c.entityid
                 AND f.candidate_rank < c.candidate_rank) THEN 'not_tried'
    WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.route = r.route AND v.entity = c.entityid
                     AND v.financialid = c.financialid AND v.statementid = c.statementid) THEN 'absent'
    WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.route = r.route AND v.entity = c.entityid
                     AND v.financialid = c.financialid AND v.statementid = c.statementid
                     AND v.loaded <= r.sourcepopulateddate_) THEN 'late'
    WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.route = r.route AND v.entity = c.entityid
                     AND v.financialid = c.financialid AND v.statementid = c.statementid
                     AND v.loaded <= r.sourcepopulateddate_ AND v.figures) THEN 'no_figures'
    ELSE 'no_counterpart'
  END AS verdict
FROM snap_candidates c
JOIN snap_resolved r ON r.approveid = c.approveid AND r.entityid = c.entityid
