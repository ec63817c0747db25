SELECT DISTINCT s.approveid, TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AS entityid, s.approveddate
FROM scenario s
WHERE s.approveddate <= $cutover AND TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM scenario_legacy l
                  WHERE l.entityid = TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AND l.financialcontext = s.financialcontext
                    AND l.approveddate = s.approveddate)
