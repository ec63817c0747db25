-- needs: explode_statement_refs
SELECT approveid, financialid, statementid FROM explode_statement_refs r
WHERE NOT EXISTS (SELECT 1 FROM statement_legacy s
                  WHERE s.financialid = r.financialid AND s.statementid = r.statementid)
