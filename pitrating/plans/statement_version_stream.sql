SELECT DISTINCT ON (pkid_) pkid_, versionid_, entityid, financialid, statementid, statementyear,
       salesrevenues, totalassets, sourcepopulateddate_
FROM statement_current
ORDER BY pkid_, sourcepopulateddate_ DESC NULLS LAST, versionid_ DESC, salesrevenues DESC NULLS LAST,
         totalassets DESC NULLS LAST, entityid DESC NULLS LAST,
         financialid DESC NULLS LAST, statementid DESC NULLS LAST, statementyear DESC NULLS LAST
