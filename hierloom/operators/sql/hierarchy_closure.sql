-- Upward walks from every current row through current supervisors, with a cycle guard.
WITH RECURSIVE cur AS (SELECT emp, suprvsr FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
walk(descendant, ancestor, nxt, depth, path, cycle) AS (
  SELECT emp, emp, suprvsr, 1::BIGINT, [emp], false FROM cur
  UNION ALL
  SELECT w.descendant, c.emp, c.suprvsr, w.depth + 1, list_append(w.path, c.emp),
         coalesce(list_contains(w.path, c.emp), false)
  FROM walk w JOIN cur c ON c.emp = w.nxt WHERE NOT w.cycle)
SELECT descendant, ancestor, depth, path, cycle FROM walk
