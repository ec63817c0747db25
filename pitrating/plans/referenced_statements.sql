-- needs: explode_statement_refs
SELECT r.approveid, s.pkid_, s.versionid_, s.entityid, s.financialid, s.statementid,
       s.statementdatekey_, s.statementyear, s.sourcepopulateddate_
FROM explode_statement_refs r
JOIN (SELECT DISTINCT * FROM statement_legacy) s
  ON s.financialid = r.financialid AND s.statementid = r.statementid
