-- needs: scenario_decoded
SELECT approveid, financialcontext, financialid, entityversion, blank FROM scenario_decoded
