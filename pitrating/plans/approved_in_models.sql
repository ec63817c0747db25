-- Approved scenario rows of the models in the model list.
SELECT * FROM scenario
WHERE isdeleted_ = 'false'
  AND lower(regexp_replace(islatestapprovedscenario, $trim_re, '', 'g')) IN ('true', 't', 'yes', 'y', 'on', '1')
  AND lower(regexp_replace(isprimary, $trim_re, '', 'g')) IN ('true', 't', 'yes', 'y', 'on', '1')
  AND modelid IN $models
  AND approvalstatus = '2'
  AND approveddate IS NOT NULL
