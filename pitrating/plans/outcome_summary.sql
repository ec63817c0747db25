-- needs: scenario_outcomes
SELECT route, outcome, count(*) AS scenarios, count(*) FILTER (WHERE malformed) AS malformed
FROM scenario_outcomes GROUP BY route, outcome
