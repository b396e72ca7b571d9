-- Windowed events as new versions.
SELECT emp, grade, effective_dt AS rpt_st_dt,
       CASE WHEN upper(status) = 'RESIGNED' THEN effective_dt ELSE DATE '9999-12-31' END AS rpt_end_dt, suprvsr
FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
