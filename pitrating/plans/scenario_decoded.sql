-- Every scenario row with its context decoded (helper of several jobs).
SELECT *,
  CASE WHEN blank THEN NULL
       ELSE COALESCE(CASE WHEN strpos(rest, '#') > 0
                          THEN TRY_CAST(regexp_extract(substr(rest, 1, strpos(rest, '#') - 1), $int_re, 1) AS INTEGER) END, 0)
  END AS entityversion,
  COALESCE(len(list_filter(raw_ids, lambda x: x IS NULL)) > 0, FALSE) AS bad_ids,
  CASE WHEN len(list_filter(raw_ids, lambda x: x IS NULL)) > 0 THEN []::INTEGER[] ELSE list_distinct(raw_ids) END AS stmt_ids
FROM (
  SELECT *, list_transform(texts, lambda t: TRY_CAST(regexp_extract(t, $int_re, 1) AS INTEGER)) AS raw_ids
  FROM (
    SELECT s.*,
      TRY_CAST(regexp_extract(s.entityid, $int_re, 1) AS BIGINT) AS entity,
      (s.financialcontext IS NULL OR s.financialcontext IN ('', '###')) AS blank,
      COALESCE(CASE WHEN strpos(s.financialcontext, ':') > 0
                    THEN TRY_CAST(regexp_extract(substr(s.financialcontext, 1, strpos(s.financialcontext, ':') - 1), $int_re, 1) AS INTEGER) END, 0) AS financialid,
      CASE WHEN strpos(s.financialcontext, ';') > 0 THEN substr(s.financialcontext, strpos(s.financialcontext, ';') + 1)
           ELSE s.financialcontext END AS rest,
      list_transform(list_filter(string_split(regexp_extract(s.financialcontext, '([^#]*)$$', 1), ';'),
                                 lambda p: strpos(p, ':') > 0), lambda p: split_part(p, ':', 1)) AS texts
    FROM scenario s
  )
)
