-- One line per current employee for the organisation chart.
WITH RECURSIVE cur AS (SELECT emp, suprvsr FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
walk(descendant, ancestor, nxt, depth, path, cycle) AS (
  SELECT emp, emp, suprvsr, 1::BIGINT, [emp], false FROM cur
  UNION ALL
  SELECT w.descendant, c.emp, c.suprvsr, w.depth + 1, list_append(w.path, c.emp),
         coalesce(list_contains(w.path, c.emp), false)
  FROM walk w JOIN cur c ON c.emp = w.nxt WHERE NOT w.cycle),
counts AS (SELECT ancestor AS emp, count(*) FILTER (WHERE depth = 2) AS d, count(*) AS t
           FROM walk WHERE depth >= 2 GROUP BY ancestor),
cr AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
par AS (SELECT emp AS id, suprvsr AS parent FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY
        rpt_st_dt DESC NULLS LAST, suprvsr ASC NULLS LAST) AS rn FROM cr) WHERE rn = 1),
starts AS (SELECT DISTINCT emp, suprvsr,
           suprvsr IS NULL OR suprvsr = '' OR coalesce(suprvsr = emp, false) AS blocked FROM cr),
chainwalk(emp, suprvsr, chain) AS (
  SELECT emp, suprvsr, CASE WHEN blocked THEN []::VARCHAR[] ELSE [suprvsr] END FROM starts
  UNION ALL
  SELECT w.emp, w.suprvsr, list_append(w.chain, p.parent)
  FROM chainwalk w JOIN par p ON p.id = w.chain[-1]
  WHERE len(w.chain) > 0 AND p.parent IS NOT NULL AND p.parent <> ''
    AND NOT list_contains(w.chain, p.parent) AND p.parent IS DISTINCT FROM w.emp),
chains AS (SELECT emp, suprvsr, max(len(chain)) AS levels FROM chainwalk GROUP BY emp, suprvsr),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_st_dt DESC NULLS LAST,
           suprvsr ASC NULLS LAST, grade DESC NULLS LAST) AS rn FROM cr) WHERE rn = 1)
SELECT c.emp, c.grade, c.suprvsr, c.rpt_st_dt, ch.levels::BIGINT AS levels,
       coalesce(k.d, 0)::BIGINT AS direct_reportees, coalesce(k.t, 0)::BIGINT AS total_reportees
FROM chosen c
LEFT JOIN par p ON p.id IS NOT DISTINCT FROM c.emp
LEFT JOIN chains ch ON ch.emp IS NOT DISTINCT FROM p.id AND ch.suprvsr IS NOT DISTINCT FROM p.parent
LEFT JOIN counts k ON k.emp = c.emp
