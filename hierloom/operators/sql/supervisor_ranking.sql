-- Report A as coded.
WITH edges AS (SELECT DISTINCT emp, suprvsr FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
per_sup AS (SELECT suprvsr, count(emp) AS n FROM edges GROUP BY suprvsr),
grp AS (SELECT emp, grade, rpt_st_dt, count(*) AS rows FROM org_history GROUP BY emp, grade, rpt_st_dt),
counted AS (SELECT g.emp, g.grade, g.rpt_st_dt, (g.rows * p.n)::BIGINT AS count
            FROM grp g JOIN per_sup p ON g.emp = p.suprvsr WHERE g.rows * p.n > 0)
SELECT emp, grade, count,
       row_number() OVER (PARTITION BY grade ORDER BY count, rpt_st_dt NULLS LAST, emp NULLS LAST)::BIGINT AS rank
FROM counted
