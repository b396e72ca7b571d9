-- Report B: mean direct and total subordinates per grade, rounded half away from zero.
WITH RECURSIVE cur AS (SELECT emp, suprvsr, grade FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
walk(descendant, ancestor, nxt, depth, path, cycle) AS (
  SELECT emp, emp, suprvsr, 1::BIGINT, [emp], false FROM cur
  UNION ALL
  SELECT w.descendant, c.emp, c.suprvsr, w.depth + 1, list_append(w.path, c.emp),
         coalesce(list_contains(w.path, c.emp), false)
  FROM walk w JOIN cur c ON c.emp = w.nxt WHERE NOT w.cycle),
counts AS (SELECT ancestor AS emp, count(*) FILTER (WHERE depth = 2) AS d, count(*) AS t
           FROM walk WHERE depth >= 2 GROUP BY ancestor)
SELECT c.grade, round(avg(k.d)::DECIMAL(38, 10), 1)::DOUBLE AS avg_dir_reportees,
       round(avg(k.t)::DECIMAL(38, 10), 1)::DOUBLE AS avg_total_reportees
FROM cur c JOIN counts k ON c.emp = k.emp GROUP BY c.grade
