-- needs: snapshot_diff
SELECT grade_before, grade_after, count(*) AS entities FROM snapshot_diff
WHERE change IN ('changed', 'same') GROUP BY grade_before, grade_after
