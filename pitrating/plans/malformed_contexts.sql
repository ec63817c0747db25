-- needs: scenario_decoded
SELECT DISTINCT approveid, financialcontext, reason FROM (
  SELECT approveid, financialcontext, 'blank' AS reason FROM scenario_decoded WHERE blank
  UNION ALL SELECT approveid, financialcontext, 'no_financial_id' FROM scenario_decoded WHERE NOT blank AND financialid = 0
  UNION ALL SELECT approveid, financialcontext, 'no_entity_version' FROM scenario_decoded WHERE NOT blank AND entityversion = 0
  UNION ALL SELECT approveid, financialcontext, 'bad_statement_id' FROM scenario_decoded WHERE bad_ids
  UNION ALL SELECT approveid, financialcontext, 'no_statement_ids' FROM scenario_decoded
            WHERE NOT blank AND NOT bad_ids AND COALESCE(len(stmt_ids), 0) = 0
)
