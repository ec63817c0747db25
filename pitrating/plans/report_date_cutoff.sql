SELECT entityid, approveid, approveddate FROM scenario
WHERE CAST(approveddate AS DATE) <= $report_date
