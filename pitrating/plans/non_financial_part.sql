-- needs: snap_resolved
-- Figure-less rows of non-financial models for the model list in use (helper).
SELECT COALESCE(cdi, '') AS cdi, COALESCE(afm, '') AS afm, CASE WHEN grade_label IS NULL THEN '' WHEN regexp_matches(grade_label, '^\p{Nd}') THEN substr(grade_label, 1, 1) ELSE grade_label END AS grade,
       strftime(approveddate, '%d-%m-%Y') AS approveddate,
       CASE WHEN nextreviewdate IS NULL THEN NULL WHEN CAST(nextreviewdate AS DATE) <= $today THEN '' ELSE strftime(nextreviewdate, '%d-%m-%Y') END AS nextreviewdate,
       modelid AS ratingmodelname, CAST(NULL AS VARCHAR) AS fiscalyear,
       CAST(NULL AS VARCHAR) AS salesrevenues, CAST(NULL AS VARCHAR) AS totalassets,
       CAST(entityid AS VARCHAR) AS entityid
FROM snap_resolved
WHERE modelid <> 'FA_FIN'
