-- Report C as coded.
SELECT emp, grade FROM org_history
WHERE grade IN ('G10','G11','G12','G13','G14','G15','G16','G17','G18')
  AND NOT EXISTS (SELECT 1 FROM org_history s WHERE s.suprvsr = org_history.emp)
