SELECT financialid, statementyear AS year_before, year_after, year_after - statementyear - 1 AS missing_years
FROM (
  SELECT financialid, statementyear,
         (SELECT min(s2.statementyear) FROM statement_legacy s2
          WHERE s2.financialid = y.financialid AND s2.statementyear > y.statementyear) AS year_after
  FROM (SELECT DISTINCT financialid, statementyear FROM statement_legacy
        WHERE financialid IS NOT NULL AND statementyear IS NOT NULL) y
)
WHERE year_after - statementyear > 1
