-- needs: snap_resolved, statement_recency
-- Ranked candidate statements of the selected financial scenarios (helper).
SELECT r.approveid, r.entityid, r.financialid, r.statementid, c.statementdatekey,
       row_number() OVER (PARTITION BY r.approveid, r.entityid
                          ORDER BY c.statementdatekey DESC NULLS FIRST, r.statementid DESC) AS candidate_rank
FROM (SELECT DISTINCT approveid, entityid, financialid, unnest(stmt_ids) AS statementid
      FROM snap_resolved WHERE modelid = 'FA_FIN') r
JOIN statement_recency c ON c.financialid = r.financialid AND c.statementid = r.statementid
