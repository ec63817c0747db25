-- needs: grade_history
SELECT entityid, approveid, changed_on, grade_before, grade_after, days_held
FROM (
  SELECT entityid, approveid, valid_from AS changed_on, grade AS grade_after,
         lag(grade) OVER w AS grade_before,
         date_diff('day', lag(valid_from) OVER w, valid_from) AS days_held
  FROM grade_history
  WINDOW w AS (PARTITION BY entityid ORDER BY valid_from)
)
WHERE grade_before IS NOT NULL AND grade_before <> grade_after
