-- needs: report_order
SELECT * FROM report_order
