-- needs: report_order, report_order@earlier_run
WITH then_rows AS (SELECT * EXCLUDE (row_no) FROM report_order__earlier_run),
now_rows AS (SELECT * EXCLUDE (row_no) FROM report_order),
differing AS (
  SELECT entityid FROM (SELECT * FROM then_rows EXCEPT ALL SELECT * FROM now_rows)
  UNION
  SELECT entityid FROM (SELECT * FROM now_rows EXCEPT ALL SELECT * FROM then_rows)
), then_grades AS (SELECT DISTINCT entityid, grade FROM then_rows),
now_grades AS (SELECT DISTINCT entityid, grade FROM now_rows)
SELECT CAST(d.entityid AS BIGINT) AS entityid,
       CASE WHEN t.entityid IS NULL THEN 'added' WHEN n.entityid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       t.grade AS grade_then, n.grade AS grade_now
FROM differing d
LEFT JOIN then_grades t ON t.entityid = d.entityid
LEFT JOIN now_grades n ON n.entityid = d.entityid
