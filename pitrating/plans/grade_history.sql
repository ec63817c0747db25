-- needs: approved_in_models
WITH per_approval AS (
  SELECT DISTINCT ON (entity, approveddate, approveid) *
  FROM (SELECT a.*, TRY_CAST(regexp_extract(a.entityid, $int_re, 1) AS BIGINT) AS entity FROM approved_in_models a)
  WHERE entity IS NOT NULL
  ORDER BY entity, approveddate, approveid, sourcepopulateddate_ DESC NULLS LAST, financialcontext ASC NULLS LAST,
           nextreviewdate DESC NULLS LAST, modelid ASC NULLS LAST
), spans AS (
  SELECT entity, approveid, approveddate, CAST(approveddate AS DATE) AS valid_from,
         CAST(lead(approveddate) OVER (PARTITION BY entity ORDER BY approveddate, approveid) AS DATE) AS valid_to
  FROM per_approval
), labels AS (
  SELECT r.approveid, min(sc.ratingscalevalue) AS grade_label
  FROM rating r LEFT JOIN rating_scale sc ON sc.ratingscalekey_ = r.finalgrade GROUP BY r.approveid
)
SELECT s.entity AS entityid, s.approveid, s.approveddate,
       CASE WHEN l.grade_label IS NULL THEN '' WHEN regexp_matches(l.grade_label, '^\p{Nd}') THEN substr(l.grade_label, 1, 1)
            ELSE l.grade_label END AS grade,
       s.valid_from, s.valid_to
FROM spans s LEFT JOIN labels l ON l.approveid = s.approveid
WHERE s.valid_to IS NULL OR s.valid_from < s.valid_to
