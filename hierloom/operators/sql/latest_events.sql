-- Latest windowed event per employee.
SELECT emp, grade, effective_dt, suprvsr, status, posted_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY emp ORDER BY posted_dt DESC NULLS LAST, effective_dt DESC NULLS LAST,
         status ASC NULLS LAST, suprvsr ASC NULLS LAST, grade ASC NULLS LAST) AS rn
  FROM change_log WHERE posted_dt BETWEEN DATE '2026-03-02' AND DATE '2026-03-15') WHERE rn = 1
