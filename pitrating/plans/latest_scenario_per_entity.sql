-- needs: approved_in_models
SELECT DISTINCT ON (entity) entity AS entityid, approveid, financialcontext, approveddate,
       sourcepopulateddate_, nextreviewdate, modelid, grade_label
FROM (
  SELECT a.*, TRY_CAST(regexp_extract(a.entityid, $int_re, 1) AS BIGINT) AS entity, sc.ratingscalevalue AS grade_label
  FROM approved_in_models a
  LEFT JOIN rating r ON r.approveid = a.approveid
  LEFT JOIN rating_scale sc ON sc.ratingscalekey_ = r.finalgrade
  WHERE CAST(a.approveddate AS DATE) <= $report_date
) c
WHERE entity IS NOT NULL
ORDER BY entity, approveddate DESC, approveid DESC, grade_label ASC NULLS LAST,
         sourcepopulateddate_ DESC NULLS LAST, financialcontext ASC NULLS LAST,
         nextreviewdate DESC NULLS LAST, modelid ASC NULLS LAST
