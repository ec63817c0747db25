-- needs: amounts_per_version
SELECT DISTINCT ON (s.pkid_) s.pkid_, s.versionid_, s.entityid, s.financialid, s.statementid,
       s.statementyear, s.sourcepopulateddate_, a.salesrevenues, a.totalassets
FROM statement_legacy s
JOIN amounts_per_version a ON a.pkid_ = s.pkid_ AND a.versionid_ = s.versionid_
WHERE s.sourcepopulateddate_ <= $as_of
ORDER BY s.pkid_, s.sourcepopulateddate_ DESC, s.versionid_ DESC, s.entityid DESC NULLS LAST,
         s.financialid DESC NULLS LAST, s.statementid DESC NULLS LAST, s.statementyear DESC NULLS LAST
