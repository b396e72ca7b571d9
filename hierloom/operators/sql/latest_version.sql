-- Each employee's latest-ending version.
SELECT emp, grade, rpt_st_dt, rpt_end_dt, suprvsr, suprvsr_hier FROM (
  SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_end_dt DESC NULLS FIRST, rpt_st_dt DESC NULLS LAST,
         suprvsr_hier ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
  FROM org_history) WHERE rn = 1
