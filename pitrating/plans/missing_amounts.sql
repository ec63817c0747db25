SELECT DISTINCT pkid_, versionid_ FROM statement_legacy s
WHERE NOT EXISTS (SELECT 1 FROM amounts_legacy a WHERE a.pkid_ = s.pkid_ AND a.versionid_ = s.versionid_)
