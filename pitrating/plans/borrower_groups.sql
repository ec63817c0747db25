-- needs: latest_grade_as_of, first_available_statement
WITH RECURSIVE codes AS (
  SELECT entityid AS entity, cdicode, gc18 FROM entity_legacy WHERE entityid IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT), cdicode, gc18 FROM entity_current
  WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NOT NULL
), held AS (
  SELECT DISTINCT entity, kind, lower(regexp_replace(code, $trim_re, '', 'g')) AS code
  FROM (SELECT entity, 'cdi' AS kind, cdicode AS code FROM codes UNION ALL SELECT entity, 'tax', gc18 FROM codes)
), usable AS (
  SELECT kind, code FROM held WHERE code <> '' GROUP BY kind, code HAVING count(*) <= $most_holders
), links AS (
  SELECT DISTINCT a.entity AS a, b.entity AS b
  FROM held a JOIN held b ON a.kind = b.kind AND a.code = b.code JOIN usable u ON u.kind = a.kind AND u.code = a.code
), reached AS (
  SELECT DISTINCT entity AS start, entity FROM codes
  UNION
  SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.entity
), grouped AS (
  SELECT start AS entityid, min(entity) AS group_id, count(*) AS group_size FROM reached GROUP BY start
), assets AS (
  SELECT entityid, max(totalassets) AS totalassets FROM first_available_statement GROUP BY entityid
)
SELECT g.entityid, g.group_id, g.group_size, l.grade, a.totalassets,
       CAST(sum(a.totalassets) OVER (PARTITION BY g.group_id) AS DECIMAL(28, 3)) AS group_assets
FROM grouped g
LEFT JOIN latest_grade_as_of l ON l.entityid = g.entityid
LEFT JOIN assets a ON a.entityid = g.entityid
