-- needs: snap_resolved, snap_candidates, first_available_statement
SELECT COALESCE(cdi, '') AS cdi, COALESCE(afm, '') AS afm, CASE WHEN grade_label IS NULL THEN '' WHEN regexp_matches(grade_label, '^\p{Nd}') THEN substr(grade_label, 1, 1) ELSE grade_label END AS grade,
       strftime(approveddate, '%Y-%m-%d %H:%M:%S.%f') AS approveddate,
       CASE WHEN nextreviewdate IS NULL THEN NULL WHEN CAST(nextreviewdate AS DATE) <= $today THEN '' ELSE strftime(nextreviewdate, '%d-%m-%Y') END AS nextreviewdate,
       'FA_FIN' AS ratingmodelname, CAST(NULL AS VARCHAR) AS fiscalyear,
       CAST(NULL AS VARCHAR) AS salesrevenues, CAST(NULL AS VARCHAR) AS totalassets,
       CAST(entityid AS VARCHAR) AS entityid
FROM snap_resolved r
WHERE modelid = 'FA_FIN'
  AND EXISTS (SELECT 1 FROM snap_candidates c WHERE c.approveid = r.approveid AND c.entityid = r.entityid)
  AND NOT EXISTS (SELECT 1 FROM first_available_statement f WHERE f.approveid = r.approveid AND f.entityid = r.entityid)
