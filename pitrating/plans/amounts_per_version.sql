-- One figures row per legacy statement version: largest sales, then assets (helper).
SELECT DISTINCT ON (pkid_, versionid_) pkid_, versionid_, salesrevenues, totalassets
FROM amounts_legacy
ORDER BY pkid_, versionid_, salesrevenues DESC NULLS LAST, totalassets DESC NULLS LAST
