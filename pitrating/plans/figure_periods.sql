WITH versions AS (
  SELECT DISTINCT ON (pkid_, sourcepopulateddate_) *, TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity
  FROM statement_current WHERE sourcepopulateddate_ IS NOT NULL
  ORDER BY pkid_, sourcepopulateddate_, versionid_ DESC NULLS LAST, salesrevenues DESC NULLS LAST,
           totalassets DESC NULLS LAST, entityid DESC NULLS LAST, financialid DESC NULLS LAST,
           statementid DESC NULLS LAST, statementyear DESC NULLS LAST
), current_during AS (
  SELECT *, sourcepopulateddate_ AS since,
         COALESCE(lead(sourcepopulateddate_) OVER (PARTITION BY pkid_ ORDER BY sourcepopulateddate_), TIMESTAMP '9999-01-01') AS until
  FROM versions
), moments AS (
  SELECT DISTINCT entity, financialid, statementyear, unnest([since, until]) AS moment FROM current_during
  WHERE entity IS NOT NULL AND financialid IS NOT NULL AND statementyear IS NOT NULL
), shown AS (
  SELECT DISTINCT ON (m.entity, m.financialid, m.statementyear, m.moment) m.*, v.pkid_ IS NOT NULL AS present, v.salesrevenues, v.totalassets
  FROM moments m LEFT JOIN current_during v
    ON v.entity = m.entity AND v.financialid = m.financialid AND v.statementyear = m.statementyear AND v.since <= m.moment AND m.moment < v.until
  ORDER BY m.entity, m.financialid, m.statementyear, m.moment, v.statementid DESC NULLS LAST, v.pkid_
), numbered AS (
  SELECT *, row_number() OVER account - row_number() OVER same AS run
  FROM shown
  WINDOW account AS (PARTITION BY entity, financialid, statementyear ORDER BY moment),
         same AS (PARTITION BY entity, financialid, statementyear, present, salesrevenues, totalassets ORDER BY moment)
), runs AS (
  SELECT entity, financialid, statementyear, present, salesrevenues, totalassets, min(moment) AS known_from
  FROM numbered GROUP BY entity, financialid, statementyear, present, salesrevenues, totalassets, run
), closed AS (
  SELECT *, lead(known_from) OVER (PARTITION BY entity, financialid, statementyear ORDER BY known_from) AS known_to FROM runs
)
SELECT entity AS entityid, financialid, statementyear, known_from, NULLIF(known_to, TIMESTAMP '9999-01-01') AS known_to,
       salesrevenues, totalassets
FROM closed WHERE present
