SELECT 'scenario' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM scenario
UNION ALL
SELECT 'scenario_legacy' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM scenario_legacy
UNION ALL
SELECT 'rating' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM rating
UNION ALL
SELECT 'rating_scale' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM rating_scale
UNION ALL
SELECT 'entity_legacy' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM entity_legacy
UNION ALL
SELECT 'entity_current' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM entity_current
UNION ALL
SELECT 'statement_legacy' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM statement_legacy
UNION ALL
SELECT 'amounts_legacy' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM amounts_legacy
UNION ALL
SELECT 'statement_current' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM statement_current
