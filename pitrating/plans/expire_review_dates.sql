SELECT approveid, nextreviewdate, CASE WHEN nextreviewdate IS NULL THEN NULL WHEN CAST(nextreviewdate AS DATE) <= $today THEN '' ELSE strftime(nextreviewdate, '%d-%m-%Y') END AS review FROM scenario
