-- Report C as documented.
WITH cur AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
g AS (SELECT emp, grade FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_st_dt DESC NULLS LAST,
      grade DESC NULLS LAST) AS rn FROM cur) WHERE rn = 1)
SELECT emp, grade FROM g
WHERE grade IN ('G10','G11','G12','G13','G14','G15','G16','G17','G18')
  AND NOT EXISTS (SELECT 1 FROM cur s WHERE s.suprvsr = g.emp)
