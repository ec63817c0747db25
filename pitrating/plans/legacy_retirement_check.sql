-- needs: snap_resolved, snap_candidates, first_available_statement, first_available_statement@all_current
WITH sets AS (
  SELECT r.approveid, r.entityid,
    (SELECT list(DISTINCT {'s': f.statementid, 'p': f.pkid_, 'y': f.statementyear, 'r': f.salesrevenues, 'a': f.totalassets})
     FROM first_available_statement f WHERE f.approveid = r.approveid AND f.entityid = r.entityid) AS old,
    (SELECT list(DISTINCT {'s': f.statementid, 'p': f.pkid_, 'y': f.statementyear, 'r': f.salesrevenues, 'a': f.totalassets})
     FROM first_available_statement__all_current f WHERE f.approveid = r.approveid AND f.entityid = r.entityid) AS new
  FROM snap_resolved r
  WHERE r.route = 'legacy'
    AND EXISTS (SELECT 1 FROM snap_candidates c WHERE c.approveid = r.approveid AND c.entityid = r.entityid)
)
SELECT approveid, entityid,
  CASE WHEN old IS NULL AND new IS NULL THEN 'none' WHEN new IS NULL THEN 'lost' WHEN old IS NULL THEN 'gained'
       WHEN list_sort(old) = list_sort(new) THEN 'same' ELSE 'changed' END AS change,
  old[1].s AS statement_before, new[1].s AS statement_after
FROM sets
