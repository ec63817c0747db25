-- needs: first_available_statement, latest_scenario_per_entity
SELECT * FROM (
  SELECT DISTINCT ON (f.approveid, f.entityid, f.pkid_)
         f.approveid, f.entityid, f.pkid_, f.versionid_ AS reported_version, s.versionid_ AS revised_version,
         f.salesrevenues AS reported_sales, s.salesrevenues AS revised_sales,
         f.totalassets AS reported_assets, s.totalassets AS revised_assets, s.sourcepopulateddate_ AS revised_at
  FROM first_available_statement f
  JOIN latest_scenario_per_entity l ON l.approveid = f.approveid AND l.entityid = f.entityid
  JOIN statement_current s
    ON s.pkid_ = f.pkid_ AND TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) = f.entityid
   AND s.sourcepopulateddate_ > l.sourcepopulateddate_ AND s.sourcepopulateddate_ <= $restated_by
  ORDER BY f.approveid, f.entityid, f.pkid_, s.sourcepopulateddate_ DESC, s.versionid_ DESC NULLS LAST,
           s.salesrevenues DESC NULLS LAST, s.totalassets DESC NULLS LAST
) WHERE reported_sales IS DISTINCT FROM revised_sales OR reported_assets IS DISTINCT FROM revised_assets
