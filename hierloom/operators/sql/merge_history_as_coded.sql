-- Distinct union of the closed stored versions and the new versions with paths.
WITH win AS (SELECT * FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'),
latest AS (
  SELECT emp, effective_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY emp ORDER BY posted_dt DESC NULLS LAST, effective_dt DESC NULLS LAST,
           status ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn FROM win)
  WHERE rn = 1 AND emp IS NOT NULL AND effective_dt IS NOT NULL),
ref AS (
  SELECT emp, suprvsr_hier FROM (
    SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_end_dt DESC NULLS FIRST, rpt_st_dt DESC NULLS LAST,
           suprvsr_hier ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
    FROM org_history) WHERE rn = 1)
SELECT h.emp, h.grade, h.rpt_st_dt, coalesce(l.effective_dt - 1, h.rpt_end_dt) AS rpt_end_dt, h.suprvsr, h.suprvsr_hier
FROM org_history h LEFT JOIN latest l ON h.emp = l.emp
UNION
SELECT e.emp, e.grade, e.effective_dt,
       CASE WHEN upper(e.status) = 'RESIGNED' THEN e.effective_dt ELSE DATE '9999-12-31' END,
       e.suprvsr,
       regexp_replace(coalesce(e.suprvsr, '') || '-' || coalesce(r.suprvsr_hier, ''), '-+$', '')
FROM win e LEFT JOIN ref r ON e.suprvsr = r.emp
