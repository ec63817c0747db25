SELECT entityid, versionid_, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT entityid, versionid_, sourcepopulateddate_ AS valid_from
      FROM entity_legacy WHERE sourcepopulateddate_ IS NOT NULL)
WINDOW w AS (PARTITION BY entityid ORDER BY valid_from, versionid_)
