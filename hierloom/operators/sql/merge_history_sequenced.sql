-- Sequenced merge: winning event per (emp, effective_dt) replaces stored rows with that start,
-- then every dated row ends no later than the day before the next greater start.
WITH win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp, effective_dt ORDER BY posted_dt DESC NULLS LAST,
           status ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
    FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
      AND emp IS NOT NULL AND effective_dt IS NOT NULL) WHERE rn = 1),
ref AS (
  SELECT emp, suprvsr_hier FROM (
    SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_end_dt DESC NULLS FIRST, rpt_st_dt DESC NULLS LAST,
           suprvsr_hier ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
    FROM org_history) WHERE rn = 1),
new AS (
  SELECT e.emp, e.grade, e.effective_dt AS rpt_st_dt,
         CASE WHEN upper(e.status) = 'RESIGNED' THEN e.effective_dt ELSE DATE '9999-12-31' END AS rpt_end_dt,
         e.suprvsr,
         coalesce((SELECT min(h.suprvsr_hier) FROM org_history h
                   WHERE h.emp = e.emp AND h.rpt_st_dt = e.effective_dt AND h.suprvsr = e.suprvsr),
                  regexp_replace(coalesce(e.suprvsr, '') || '-' || coalesce(r.suprvsr_hier, ''), '-+$', '')) AS suprvsr_hier
  FROM win e LEFT JOIN ref r ON e.suprvsr = r.emp),
allrows AS (
  SELECT * FROM org_history h
  WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.emp = h.emp AND n.rpt_st_dt = h.rpt_st_dt)
  UNION ALL SELECT * FROM new)
SELECT a.emp, a.grade, a.rpt_st_dt,
       CASE WHEN a.rpt_st_dt IS NULL THEN a.rpt_end_dt
            ELSE least(a.rpt_end_dt, (SELECT min(b.rpt_st_dt) FROM allrows b
                                      WHERE b.emp IS NOT DISTINCT FROM a.emp AND b.rpt_st_dt > a.rpt_st_dt) - 1)
       END AS rpt_end_dt,
       a.suprvsr, a.suprvsr_hier
FROM allrows a
