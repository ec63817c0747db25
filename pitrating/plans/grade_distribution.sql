-- needs: report_union
SELECT grade, count(DISTINCT entityid) AS entities, count(*) AS report_rows FROM report_union GROUP BY grade
