-- needs: report_union@before, report_union@after
WITH b AS (SELECT CAST(entityid AS BIGINT) AS entityid, max(grade) AS grade FROM report_union__before GROUP BY 1),
     a AS (SELECT CAST(entityid AS BIGINT) AS entityid, max(grade) AS grade FROM report_union__after GROUP BY 1)
SELECT COALESCE(b.entityid, a.entityid) AS entityid, b.grade AS grade_before, a.grade AS grade_after,
       CASE WHEN b.entityid IS NULL THEN 'added' WHEN a.entityid IS NULL THEN 'removed'
            WHEN b.grade <> a.grade THEN 'changed' ELSE 'same' END AS change
FROM b FULL OUTER JOIN a ON a.entityid = b.entityid
