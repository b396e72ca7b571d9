-- Grade-to-grade moves between consecutive versions.
WITH o AS (SELECT grade, lag(grade) OVER w AS pg, row_number() OVER w AS rn
           FROM org_history WHERE rpt_st_dt IS NOT NULL
           WINDOW w AS (PARTITION BY emp ORDER BY rpt_st_dt NULLS LAST, rpt_end_dt NULLS LAST, suprvsr NULLS LAST,
                        grade NULLS LAST, suprvsr_hier NULLS LAST))
SELECT pg AS from_grade, grade AS to_grade, count(*)::BIGINT AS moves
FROM o WHERE rn > 1 AND grade IS DISTINCT FROM pg GROUP BY pg, grade
