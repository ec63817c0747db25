-- needs: snap_legacy_matches, snap_current_matches
WITH m AS (
  SELECT *, 'legacy' AS route FROM snap_legacy_matches
  UNION ALL
  SELECT *, 'current' AS route FROM snap_current_matches
)
SELECT approveid, entityid, route, statementid, candidate_rank, pkid_, versionid_, statementyear,
       salesrevenues, totalassets, nextreviewdate
FROM m
WHERE candidate_rank = (SELECT min(m2.candidate_rank) FROM m m2 WHERE m2.approveid = m.approveid AND m2.entityid = m.entityid)
