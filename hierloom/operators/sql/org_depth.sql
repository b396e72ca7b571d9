-- Levels above every current employee and the top of its line.
WITH RECURSIVE cur AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
par AS (SELECT emp AS id, suprvsr AS parent FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY
        rpt_st_dt DESC NULLS LAST, suprvsr ASC NULLS LAST) AS rn FROM cur) WHERE rn = 1),
starts AS (SELECT DISTINCT emp, suprvsr,
           suprvsr IS NULL OR suprvsr = '' OR coalesce(suprvsr = emp, false) AS blocked FROM cur),
walk(emp, suprvsr, chain) AS (
  SELECT emp, suprvsr, CASE WHEN blocked THEN []::VARCHAR[] ELSE [suprvsr] END FROM starts
  UNION ALL
  SELECT w.emp, w.suprvsr, list_append(w.chain, p.parent)
  FROM walk w JOIN par p ON p.id = w.chain[-1]
  WHERE len(w.chain) > 0 AND p.parent IS NOT NULL AND p.parent <> ''
    AND NOT list_contains(w.chain, p.parent) AND p.parent IS DISTINCT FROM w.emp),
chains AS (SELECT emp, suprvsr, arg_max(chain, len(chain)) AS chain FROM walk GROUP BY emp, suprvsr)
SELECT p.id AS emp, len(c.chain)::BIGINT AS levels, CASE WHEN len(c.chain) > 0 THEN c.chain[-1] END AS top
FROM par p JOIN chains c ON p.id IS NOT DISTINCT FROM c.emp AND p.parent IS NOT DISTINCT FROM c.suprvsr
