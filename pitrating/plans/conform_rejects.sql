SELECT 'scenario' AS table_name, entityid AS entityid_text, count(*) AS rows FROM scenario WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NULL GROUP BY entityid
UNION ALL
SELECT 'entity_current' AS table_name, entityid AS entityid_text, count(*) AS rows FROM entity_current WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NULL GROUP BY entityid
UNION ALL
SELECT 'statement_legacy' AS table_name, entityid AS entityid_text, count(*) AS rows FROM statement_legacy WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NULL GROUP BY entityid
UNION ALL
SELECT 'statement_current' AS table_name, entityid AS entityid_text, count(*) AS rows FROM statement_current WHERE TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) IS NULL GROUP BY entityid
