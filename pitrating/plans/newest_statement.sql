-- needs: ranked_statements
SELECT a.approveid,
       COALESCE((SELECT r.statementid FROM ranked_statements r
                 WHERE r.approveid = a.approveid AND r.candidate_rank = 1), 0) AS newest_statementid
FROM (SELECT DISTINCT approveid FROM scenario) a
