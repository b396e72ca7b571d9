-- Current reporting lines whose supervisor holds a lower listed grade.
WITH c AS (SELECT emp, grade, suprvsr FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY
           rpt_st_dt DESC NULLS LAST, grade DESC NULLS LAST, suprvsr ASC NULLS LAST) AS rn
           FROM org_history WHERE rpt_end_dt = DATE '9999-12-31') WHERE rn = 1),
o AS (SELECT * FROM (VALUES ('G8', 1), ('G9', 2), ('G10', 3), ('G11', 4), ('G12', 5), ('G13', 6), ('G14', 7),
      ('G15', 8), ('G16', 9), ('G17', 10), ('G18', 11)) t(grade, n))
SELECT c.emp, c.grade, c.suprvsr, s.grade AS suprvsr_grade
FROM c JOIN c s ON c.suprvsr = s.emp JOIN o oe ON oe.grade = c.grade JOIN o os ON os.grade = s.grade
WHERE os.n < oe.n
