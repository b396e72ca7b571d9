-- Supervisors per grade and number of direct current reports.
WITH cur AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
g AS (SELECT emp, grade FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_st_dt DESC NULLS LAST,
      grade DESC NULLS LAST) AS rn FROM cur) WHERE rn = 1),
d AS (SELECT suprvsr AS emp, count(DISTINCT emp) AS direct FROM cur WHERE suprvsr IS NOT NULL GROUP BY suprvsr)
SELECT g.grade, d.direct::BIGINT AS direct, count(*)::BIGINT AS supervisors FROM g JOIN d ON g.emp = d.emp
GROUP BY g.grade, d.direct
