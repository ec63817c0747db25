SELECT financialid, statementid, max(statementdatekey_) AS statementdatekey
FROM statement_legacy
WHERE financialid IS NOT NULL AND statementid IS NOT NULL
GROUP BY financialid, statementid
