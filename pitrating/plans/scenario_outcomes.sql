-- needs: latest_scenario_per_entity, snap_resolved, snap_candidates, first_available_statement, context_decoded
SELECT l.entityid, l.approveid,
  CASE WHEN l.approveddate <= $cutover THEN 'legacy' ELSE 'current' END AS route,
  CASE WHEN NOT EXISTS (SELECT 1 FROM snap_resolved r WHERE r.approveid = l.approveid AND r.entityid = l.entityid) THEN 'no_entity'
       WHEN l.modelid <> 'FA_FIN' THEN 'non_financial'
       WHEN NOT EXISTS (SELECT 1 FROM snap_candidates c WHERE c.approveid = l.approveid AND c.entityid = l.entityid) THEN 'no_candidates'
       WHEN EXISTS (SELECT 1 FROM first_available_statement f WHERE f.approveid = l.approveid AND f.entityid = l.entityid) THEN 'reported'
       ELSE 'placeholder' END AS outcome,
  COALESCE((SELECT (NOT c.blank) AND (c.financialid = 0 OR c.entityversion = 0 OR COALESCE(len(c.stmt_ids), 0) = 0)
            FROM context_decoded c WHERE c.financialcontext IS NOT DISTINCT FROM l.financialcontext), FALSE) AS malformed
FROM latest_scenario_per_entity l
