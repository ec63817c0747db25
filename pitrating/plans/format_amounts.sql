SELECT pkid_, versionid_, CASE WHEN salesrevenues IS NULL THEN NULL ELSE (CASE WHEN trunc(salesrevenues * 100) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(trunc(salesrevenues * 100) AS HUGEINT)) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(trunc(salesrevenues * 100) AS HUGEINT)) % 100 AS VARCHAR), 2, '0') END AS salesrevenues_text, CASE WHEN totalassets IS NULL THEN NULL ELSE (CASE WHEN trunc(totalassets * 100) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(trunc(totalassets * 100) AS HUGEINT)) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(trunc(totalassets * 100) AS HUGEINT)) % 100 AS VARCHAR), 2, '0') END AS totalassets_text
FROM statement_current
