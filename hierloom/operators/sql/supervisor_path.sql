-- Windowed events as versions with the path of the supervisor's latest stored version.
WITH ref AS (
  SELECT emp, suprvsr_hier FROM (
    SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_end_dt DESC NULLS FIRST, rpt_st_dt DESC NULLS LAST,
           suprvsr_hier ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
    FROM org_history) WHERE rn = 1)
SELECT e.emp, e.grade, e.effective_dt AS rpt_st_dt,
       CASE WHEN upper(e.status) = 'RESIGNED' THEN e.effective_dt ELSE DATE '9999-12-31' END AS rpt_end_dt,
       e.suprvsr,
       regexp_replace(coalesce(e.suprvsr, '') || '-' || coalesce(r.suprvsr_hier, ''), '-+$', '') AS suprvsr_hier
FROM change_log e LEFT JOIN ref r ON e.suprvsr = r.emp
WHERE e.posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
