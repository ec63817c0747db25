-- needs: first_available_statement, snap_resolved
WITH cur AS (
  SELECT DISTINCT ON (entity, versionid_) TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entity, versionid_, cdicode, gc18
  FROM entity_current WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NOT NULL
  ORDER BY entity, versionid_, cdicode ASC NULLS LAST, gc18 ASC NULLS LAST
)
SELECT CASE WHEN f.route = 'legacy' THEN r.cdi ELSE cur.cdicode END AS cdi,
       CASE WHEN f.route = 'legacy' THEN r.afm ELSE cur.gc18 END AS afm,
       CASE WHEN r.grade_label IS NULL THEN '' WHEN regexp_matches(r.grade_label, '^\p{Nd}') THEN substr(r.grade_label, 1, 1) ELSE r.grade_label END AS grade,
       strftime(r.approveddate, '%Y-%m-%d %H:%M:%S') || CASE WHEN rtrim(strftime(r.approveddate, '%f'), '0') = '' THEN '' ELSE '.' || rtrim(strftime(r.approveddate, '%f'), '0') END AS approveddate,
       CASE WHEN f.nextreviewdate IS NULL THEN NULL WHEN CAST(f.nextreviewdate AS DATE) <= $today THEN '' ELSE strftime(f.nextreviewdate, '%d-%m-%Y') END AS nextreviewdate,
       'FA_FIN' AS ratingmodelname,
       CAST(f.statementyear AS VARCHAR) AS fiscalyear,
       CASE WHEN f.salesrevenues IS NULL THEN NULL ELSE (CASE WHEN trunc(f.salesrevenues * 100) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(trunc(f.salesrevenues * 100) AS HUGEINT)) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(trunc(f.salesrevenues * 100) AS HUGEINT)) % 100 AS VARCHAR), 2, '0') END AS salesrevenues,
       CASE WHEN f.totalassets IS NULL THEN NULL ELSE (CASE WHEN trunc(f.totalassets * 100) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(trunc(f.totalassets * 100) AS HUGEINT)) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(trunc(f.totalassets * 100) AS HUGEINT)) % 100 AS VARCHAR), 2, '0') END AS totalassets,
       CAST(f.entityid AS VARCHAR) AS entityid,
       f.pkid_
FROM first_available_statement f
JOIN snap_resolved r ON r.approveid = f.approveid AND r.entityid = f.entityid
LEFT JOIN cur ON f.route = 'current' AND cur.entity = f.entityid AND cur.versionid_ = r.entityversion
