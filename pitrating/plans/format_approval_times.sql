SELECT approveid, approveddate,
       strftime(approveddate, '%Y-%m-%d %H:%M:%S') || CASE WHEN rtrim(strftime(approveddate, '%f'), '0') = '' THEN '' ELSE '.' || rtrim(strftime(approveddate, '%f'), '0') END AS figure_style,
       strftime(approveddate, '%Y-%m-%d %H:%M:%S.%f') AS placeholder_style,
       strftime(approveddate, '%d-%m-%Y') AS other_style
FROM scenario WHERE approveddate IS NOT NULL
