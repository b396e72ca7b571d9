-- Current versions: end is the OPEN marker date.
SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'
