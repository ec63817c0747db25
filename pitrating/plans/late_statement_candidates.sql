-- needs: snap_resolved, snap_candidates
WITH sc AS (SELECT * FROM snap_resolved WHERE modelid = 'FA_FIN'),
loads AS (
  SELECT 'legacy' AS route, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity, financialid, statementid, sourcepopulateddate_ AS loaded
  FROM statement_legacy
  UNION ALL
  SELECT 'current' AS route, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity, financialid, statementid, sourcepopulateddate_ AS loaded
  FROM statement_current
)
SELECT c.approveid, sc.entityid, sc.route, c.statementid, c.candidate_rank, min(l.loaded) AS first_load
FROM snap_candidates c
JOIN sc ON sc.approveid = c.approveid AND sc.entityid = c.entityid
JOIN loads l ON l.route = sc.route AND l.entity = sc.entityid
            AND l.financialid = c.financialid AND l.statementid = c.statementid
GROUP BY c.approveid, sc.entityid, sc.route, c.statementid, c.candidate_rank
HAVING min(l.loaded) IS NOT NULL AND min(l.loaded) > max(sc.sourcepopulateddate_)
