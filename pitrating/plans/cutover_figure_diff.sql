SELECT DISTINCT a.pkid_, a.versionid_, a.salesrevenues AS legacy_sales, c.salesrevenues AS current_sales,
       a.totalassets AS legacy_assets, c.totalassets AS current_assets
FROM amounts_legacy a
JOIN statement_current c ON c.pkid_ = a.pkid_ AND c.versionid_ = a.versionid_
WHERE a.salesrevenues IS DISTINCT FROM c.salesrevenues OR a.totalassets IS DISTINCT FROM c.totalassets
