-- The hundred managers with most subordinates at all levels.
WITH RECURSIVE cur AS (SELECT emp, suprvsr FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
walk(descendant, ancestor, nxt, depth, path, cycle) AS (
  SELECT emp, emp, suprvsr, 1::BIGINT, [emp], false FROM cur
  UNION ALL
  SELECT w.descendant, c.emp, c.suprvsr, w.depth + 1, list_append(w.path, c.emp),
         coalesce(list_contains(w.path, c.emp), false)
  FROM walk w JOIN cur c ON c.emp = w.nxt WHERE NOT w.cycle),
counts AS (SELECT ancestor AS emp, count(*) FILTER (WHERE depth = 2)::BIGINT AS direct_reportees,
                  count(*)::BIGINT AS total_reportees FROM walk WHERE depth >= 2 GROUP BY ancestor)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_reportees DESC, direct_reportees DESC, emp NULLS LAST)::BIGINT AS rank,
         emp, direct_reportees, total_reportees FROM counts) WHERE rank <= 100
