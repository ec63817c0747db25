SELECT financialid, statementid, count(DISTINCT (pkid_, versionid_)) AS versions
FROM statement_current c
WHERE financialid IS NOT NULL AND statementid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM statement_legacy l
                  WHERE l.financialid = c.financialid AND l.statementid = c.statementid)
GROUP BY financialid, statementid
