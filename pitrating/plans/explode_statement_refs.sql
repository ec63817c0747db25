-- needs: scenario_decoded
SELECT DISTINCT approveid, financialid, statementid
FROM (SELECT approveid, financialid, unnest(stmt_ids) AS statementid FROM scenario_decoded)
