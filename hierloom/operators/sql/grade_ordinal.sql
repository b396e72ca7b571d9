-- Place of every grade value in the declared order.
SELECT grade, CAST(CASE grade WHEN 'G8' THEN 1 WHEN 'G9' THEN 2 WHEN 'G10' THEN 3 WHEN 'G11' THEN 4
  WHEN 'G12' THEN 5 WHEN 'G13' THEN 6 WHEN 'G14' THEN 7 WHEN 'G15' THEN 8 WHEN 'G16' THEN 9
  WHEN 'G17' THEN 10 WHEN 'G18' THEN 11 END AS INTEGER) AS grade_no
FROM (SELECT grade FROM org_history UNION SELECT grade FROM change_log)
