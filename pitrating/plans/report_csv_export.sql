-- needs: report_order
SELECT cdi, afm, grade, approveddate, nextreviewdate, ratingmodelname, fiscalyear, salesrevenues,
       totalassets, entityid
FROM report_order
