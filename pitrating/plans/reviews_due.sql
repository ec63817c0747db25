-- needs: latest_scenario_per_entity
SELECT entityid, approveid, CASE WHEN grade_label IS NULL THEN '' WHEN regexp_matches(grade_label, '^\p{Nd}') THEN substr(grade_label, 1, 1) ELSE grade_label END AS grade, CAST(nextreviewdate AS DATE) AS review_date,
       date_diff('day', CAST(nextreviewdate AS DATE), $today) AS days_overdue
FROM latest_scenario_per_entity
WHERE CAST(nextreviewdate AS DATE) <= $today
