WITH known AS (
  SELECT DISTINCT ON (pkid_) *, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity
  FROM statement_current WHERE sourcepopulateddate_ <= $as_of
  ORDER BY pkid_, sourcepopulateddate_ DESC, versionid_ DESC NULLS LAST, salesrevenues DESC NULLS LAST,
           totalassets DESC NULLS LAST, entityid DESC NULLS LAST, financialid DESC NULLS LAST,
           statementid DESC NULLS LAST, statementyear DESC NULLS LAST
), yearly AS (
  SELECT DISTINCT ON (entity, financialid, statementyear) * FROM known
  WHERE entity IS NOT NULL AND financialid IS NOT NULL AND statementyear IS NOT NULL
  ORDER BY entity, financialid, statementyear, statementid DESC NULLS LAST, pkid_
)
SELECT y.entity AS entityid, y.financialid, y.statementyear, y.pkid_, y.salesrevenues, y.totalassets,
       CASE WHEN b.salesrevenues > 0 THEN CAST(y.salesrevenues AS DOUBLE) / CAST(b.salesrevenues AS DOUBLE) - 1 END AS sales_growth,
       CASE WHEN b.totalassets > 0 THEN CAST(y.totalassets AS DOUBLE) / CAST(b.totalassets AS DOUBLE) - 1 END AS assets_growth
FROM yearly y LEFT JOIN yearly b
  ON b.entity = y.entity AND b.financialid = y.financialid AND b.statementyear = y.statementyear - 1
