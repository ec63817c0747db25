SELECT s.approveid, s.entityid, r.finalgrade, sc.ratingscalevalue AS grade_label
FROM scenario s
LEFT JOIN rating r ON r.approveid = s.approveid
LEFT JOIN rating_scale sc ON sc.ratingscalekey_ = r.finalgrade
