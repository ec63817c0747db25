SELECT entityid, versionid_, count(DISTINCT (cdicode, gc18)) AS variants, count(*) AS rows
FROM entity_legacy GROUP BY entityid, versionid_
HAVING count(DISTINCT (cdicode, gc18)) >= 2
