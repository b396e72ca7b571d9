-- Distinct current (emp, suprvsr) pairs.
SELECT DISTINCT emp, suprvsr FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'
