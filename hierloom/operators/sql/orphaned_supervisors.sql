-- Supervisor ids on current rows without a current row of their own.
WITH cur AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31')
SELECT suprvsr,
       CASE WHEN suprvsr IN (SELECT emp FROM org_history WHERE emp IS NOT NULL) THEN 'departed' ELSE 'unknown' END AS kind,
       count(*)::BIGINT AS orphans
FROM cur WHERE suprvsr IS NOT NULL AND suprvsr <> ''
  AND suprvsr NOT IN (SELECT emp FROM cur WHERE emp IS NOT NULL)
GROUP BY suprvsr
