-- needs: latest_scenario_per_entity
SELECT CAST(date_trunc('month', CAST(nextreviewdate AS DATE)) AS DATE) AS review_month,
       CASE WHEN approveddate <= $cutover THEN 'legacy' ELSE 'current' END AS route,
       CASE WHEN grade_label IS NULL THEN '' WHEN regexp_matches(grade_label, '^\p{Nd}') THEN substr(grade_label, 1, 1)
            ELSE grade_label END AS grade,
       count(*) AS entities
FROM latest_scenario_per_entity
WHERE CAST(nextreviewdate AS DATE) > $report_date
GROUP BY ALL
