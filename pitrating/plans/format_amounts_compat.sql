SELECT pkid_, versionid_,
       left(CAST(salesrevenues AS VARCHAR), length(CAST(salesrevenues AS VARCHAR)) - 1) AS salesrevenues_text,
       left(CAST(totalassets AS VARCHAR), length(CAST(totalassets AS VARCHAR)) - 1) AS totalassets_text
FROM statement_current
