-- needs: ranked_statements
SELECT r.approveid, r.financialid, r.statementid,
       (SELECT max(s.statementyear) FROM statement_legacy s
        WHERE s.financialid = r.financialid AND s.statementid = r.statementid) AS statementyear
FROM ranked_statements r
WHERE r.candidate_rank = 1 AND r.statementid <> 0
