-- Versions and consecutive supervisor and grade changes per employee.
WITH o AS (SELECT emp, grade, suprvsr,
           lag(grade) OVER w AS pg, lag(suprvsr) OVER w AS ps, row_number() OVER w AS rn
           FROM org_history WHERE rpt_st_dt IS NOT NULL
           WINDOW w AS (PARTITION BY emp ORDER BY rpt_st_dt NULLS LAST, rpt_end_dt NULLS LAST, suprvsr NULLS LAST,
                        grade NULLS LAST, suprvsr_hier NULLS LAST))
SELECT emp, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE rn > 1 AND suprvsr IS DISTINCT FROM ps)::BIGINT AS supervisor_changes,
       count(*) FILTER (WHERE rn > 1 AND grade IS DISTINCT FROM pg)::BIGINT AS grade_changes
FROM o GROUP BY emp
