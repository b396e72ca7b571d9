-- Every version of a changed employee ends the day before its latest windowed change.
WITH latest AS (
  SELECT emp, effective_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY emp ORDER BY posted_dt DESC NULLS LAST, effective_dt DESC NULLS LAST,
           status ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
    FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15') WHERE rn = 1
  AND emp IS NOT NULL AND effective_dt IS NOT NULL)
SELECT h.emp, h.grade, h.rpt_st_dt, coalesce(l.effective_dt - 1, h.rpt_end_dt) AS rpt_end_dt, h.suprvsr, h.suprvsr_hier
FROM org_history h LEFT JOIN latest l ON h.emp = l.emp
