SELECT ratingscalekey_, ratingscalevalue, CASE WHEN ratingscalevalue IS NULL THEN '' WHEN regexp_matches(ratingscalevalue, '^\p{Nd}') THEN substr(ratingscalevalue, 1, 1) ELSE ratingscalevalue END AS grade FROM rating_scale
