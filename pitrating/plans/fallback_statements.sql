-- needs: first_available_statement, snap_candidates
SELECT DISTINCT f.approveid, f.entityid, f.route, c.statementid AS newest_statementid,
       f.statementid AS used_statementid, f.candidate_rank AS used_rank
FROM first_available_statement f
JOIN snap_candidates c ON c.approveid = f.approveid AND c.entityid = f.entityid AND c.candidate_rank = 1
WHERE f.candidate_rank > 1
