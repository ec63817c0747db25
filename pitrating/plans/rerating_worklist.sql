-- needs: first_available_statement, latest_scenario_per_entity, scenario_decoded, latest_grade_as_of, financial_trend@restated
WITH used AS (
  SELECT DISTINCT ON (approveid, entityid) * FROM first_available_statement WHERE statementyear IS NOT NULL
  ORDER BY approveid, entityid, statementyear DESC, pkid_
), contexts AS (SELECT DISTINCT financialcontext, financialid FROM scenario_decoded)
SELECT DISTINCT ON (u.approveid, u.entityid) u.approveid, u.entityid, g.grade, u.statementyear AS used_year, t.statementyear AS newest_year,
       CASE WHEN u.salesrevenues > 0 THEN CAST(t.salesrevenues AS DOUBLE) / CAST(u.salesrevenues AS DOUBLE) - 1 END AS sales_change,
       CASE WHEN u.totalassets > 0 THEN CAST(t.totalassets AS DOUBLE) / CAST(u.totalassets AS DOUBLE) - 1 END AS assets_change
FROM used u
JOIN latest_scenario_per_entity s ON s.approveid = u.approveid AND s.entityid = u.entityid
JOIN contexts c ON c.financialcontext IS NOT DISTINCT FROM s.financialcontext
JOIN latest_grade_as_of g ON g.entityid = u.entityid
JOIN financial_trend__restated t ON t.entityid = u.entityid AND t.financialid = c.financialid AND t.statementyear > u.statementyear
ORDER BY u.approveid, u.entityid, t.statementyear DESC
