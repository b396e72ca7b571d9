-- Log rows with the history constraints they break.
SELECT *, concat_ws(',',
  CASE WHEN emp IS NULL THEN 'emp_null' END,
  CASE WHEN length(emp) > 10 THEN 'emp_too_long' END,
  CASE WHEN length(suprvsr) > 10 THEN 'suprvsr_too_long' END,
  CASE WHEN grade IS NOT NULL AND grade NOT IN ('G8','G9','G10','G11','G12','G13','G14','G15','G16','G17','G18')
       THEN 'grade_invalid' END,
  CASE WHEN effective_dt IS NULL THEN 'effective_dt_null' END) AS violations
FROM change_log
