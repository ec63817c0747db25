-- needs: explode_statement_refs, statement_recency
SELECT r.approveid, r.financialid, r.statementid, c.statementdatekey,
       row_number() OVER (PARTITION BY r.approveid
                          ORDER BY c.statementdatekey DESC NULLS FIRST, r.statementid DESC) AS candidate_rank
FROM explode_statement_refs r
JOIN statement_recency c ON c.financialid = r.financialid AND c.statementid = r.statementid
