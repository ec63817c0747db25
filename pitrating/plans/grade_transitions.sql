WITH ratings AS (
  SELECT TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AS entity, s.approveid, s.approveddate, r.finalgrade
  FROM scenario s LEFT JOIN rating r ON r.approveid = s.approveid
  WHERE s.isdeleted_ = 'false' AND s.modelid IN $models AND s.approvalstatus = '2' AND s.approveddate IS NOT NULL
    AND lower(regexp_replace(s.isprimary, $trim_re, '', 'g')) IN ('true', 't', 'yes', 'y', 'on', '1')
), held AS (
  SELECT DISTINCT ON (y.year, entity) y.year, entity, finalgrade
  FROM ratings JOIN (SELECT unnest(range(2019, 2026)) AS year) y ON year(approveddate) <= y.year
  WHERE entity IS NOT NULL
  ORDER BY y.year, entity, approveddate DESC, approveid DESC, finalgrade ASC NULLS LAST
), moves AS (
  SELECT b.year AS cohort_year, b.finalgrade AS grade_before, a.finalgrade AS grade_after, count(*) AS entities
  FROM held b JOIN held a ON a.entity = b.entity AND a.year = b.year + 1
  GROUP BY ALL
)
SELECT CAST(m.cohort_year AS INTEGER) AS cohort_year, m.grade_before, m.grade_after, m.entities,
       m.entities / (SELECT sum(t.entities) FROM moves t WHERE t.cohort_year = m.cohort_year
                     AND t.grade_before IS NOT DISTINCT FROM m.grade_before) AS share,
       CASE WHEN m.grade_before IS NOT DISTINCT FROM m.grade_after OR b.rank = a.rank THEN 'same'
            WHEN a.rank < b.rank THEN 'upgrade' WHEN a.rank > b.rank THEN 'downgrade' ELSE 'unranked' END AS direction
FROM moves m
LEFT JOIN grade_rank b ON b.ratingscalekey_ = m.grade_before
LEFT JOIN grade_rank a ON a.ratingscalekey_ = m.grade_after
