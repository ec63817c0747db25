-- needs: snap_current_matches
SELECT approveid, statementid, candidate_rank, pkid_, versionid_, statementyear,
       salesrevenues, totalassets, nextreviewdate
FROM snap_current_matches
