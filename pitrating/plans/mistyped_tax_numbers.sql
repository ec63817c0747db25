WITH held AS (
  SELECT DISTINCT entity, regexp_replace(gc18, $trim_re, '', 'g') AS number
  FROM (SELECT entityid AS entity, gc18 FROM entity_legacy
        UNION ALL SELECT TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT), gc18 FROM entity_current)
  WHERE entity IS NOT NULL
)
SELECT a.entity AS entity_a, a.number AS number_a, b.entity AS entity_b, b.number AS number_b
FROM held a JOIN held b ON a.entity < b.entity AND a.number <> '' AND b.number <> '' AND abs(length(a.number) - length(b.number)) <= 1
WHERE levenshtein(a.number, b.number) = 1
