-- needs: financial_trend@restated, latest_grade_as_of
WITH figures AS (
  SELECT t.*, g.grade, ln(CAST(t.value AS DOUBLE)) AS x FROM (
    SELECT entityid, financialid, statementyear, 'salesrevenues' AS figure, salesrevenues AS value FROM financial_trend__restated
    UNION ALL
    SELECT entityid, financialid, statementyear, 'totalassets', totalassets FROM financial_trend__restated
  ) t JOIN latest_grade_as_of g USING (entityid) WHERE t.value > 0
), centred AS (
  SELECT *, count(*) OVER peers AS peers, median(x) OVER peers AS m FROM figures
  WINDOW peers AS (PARTITION BY figure, statementyear, grade)
), spread AS (
  SELECT *, median(abs(x - m)) OVER (PARTITION BY figure, statementyear, grade) AS s FROM centred
)
SELECT entityid, financialid, statementyear, figure, value, grade, peers, exp(m) AS peer_median, abs(x - m) / s AS score
FROM spread WHERE s > 0 AND abs(x - m) / s > $outlier_limit
