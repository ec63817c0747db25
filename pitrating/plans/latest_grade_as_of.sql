-- needs: latest_scenario_per_entity
SELECT entityid, approveid, approveddate, CASE WHEN grade_label IS NULL THEN '' WHEN regexp_matches(grade_label, '^\p{Nd}') THEN substr(grade_label, 1, 1) ELSE grade_label END AS grade
FROM latest_scenario_per_entity
