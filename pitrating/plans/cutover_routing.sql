SELECT approveid, approveddate,
       CASE WHEN approveddate <= $cutover THEN 'legacy' ELSE 'current' END AS route
FROM scenario WHERE approveddate IS NOT NULL
