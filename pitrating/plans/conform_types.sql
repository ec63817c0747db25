SELECT TRY_CAST(regexp_extract(entityid, $int_re, 1) AS BIGINT) AS entityid, approveid, financialcontext, approveddate, sourcepopulateddate_,
       CAST(nextreviewdate AS DATE) AS nextreviewdate, modelid, approvalstatus,
       CASE WHEN f_del IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN f_del IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS isdeleted_,
       CASE WHEN f_lat IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN f_lat IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS islatestapprovedscenario,
       CASE WHEN f_pri IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN f_pri IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS isprimary
FROM (
  SELECT *, lower(regexp_replace(isdeleted_, $trim_re, '', 'g')) AS f_del, lower(regexp_replace(islatestapprovedscenario, $trim_re, '', 'g')) AS f_lat, lower(regexp_replace(isprimary, $trim_re, '', 'g')) AS f_pri
  FROM scenario
)
