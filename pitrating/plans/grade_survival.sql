WITH ratings AS (
  SELECT TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AS entity, s.approveid, s.approveddate, min(r.finalgrade) AS grade
  FROM scenario s LEFT JOIN rating r ON r.approveid = s.approveid
  WHERE s.isdeleted_ = 'false' AND s.modelid IN $models AND s.approvalstatus = '2' AND CAST(s.approveddate AS DATE) <= $report_date
    AND lower(regexp_replace(s.isprimary, $trim_re, '', 'g')) IN ('true', 't', 'yes', 'y', 'on', '1')
  GROUP BY ALL HAVING entity IS NOT NULL
), cases AS (
  SELECT c.grade, c.approveddate,
         (SELECT min(l.approveddate) FROM ratings l JOIN grade_rank k ON k.ratingscalekey_ = l.grade
          WHERE l.entity = c.entity AND l.approveddate > c.approveddate AND k.rank > r.rank) AS downgraded_at
  FROM ratings c JOIN grade_rank r ON r.ratingscalekey_ = c.grade AND r.rank IS NOT NULL
), lengths AS (
  SELECT grade, downgraded_at IS NOT NULL AS downgraded,
         datediff('month', approveddate, COALESCE(downgraded_at, CAST($report_date AS TIMESTAMP))) AS length
  FROM cases
), months AS (SELECT grade, unnest(range(0, max(length) + 1)) AS month FROM lengths GROUP BY grade),
counts AS (
  SELECT m.grade, m.month, (SELECT count(*) FROM lengths l WHERE l.grade = m.grade AND l.length >= m.month) AS at_risk,
         (SELECT count(*) FROM lengths l WHERE l.grade = m.grade AND l.length = m.month AND l.downgraded) AS downgraded
  FROM months m
)
SELECT grade, CAST(month AS INTEGER) AS month, at_risk, downgraded,
       (SELECT product(1 - p.downgraded / p.at_risk) FROM counts p WHERE p.grade = c.grade AND p.month <= c.month) AS survival
FROM counts c
