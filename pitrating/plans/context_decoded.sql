-- needs: scenario_decoded
-- Decoded values per distinct context text (helper).
SELECT DISTINCT financialcontext, blank, financialid, entityversion, bad_ids, stmt_ids FROM scenario_decoded
