-- Joins and leaves per calendar month and grade.
WITH r AS (SELECT *, min(rpt_st_dt) OVER (PARTITION BY emp) AS f, max(rpt_end_dt) OVER (PARTITION BY emp) AS l
           FROM org_history),
ev AS (SELECT date_trunc('month', rpt_st_dt)::DATE AS month, grade, 1 AS j, 0 AS x FROM r WHERE rpt_st_dt = f
       UNION ALL
       SELECT date_trunc('month', rpt_end_dt)::DATE, grade, 0, 1 FROM r
       WHERE rpt_end_dt = l AND l <> DATE '9999-12-31')
SELECT month, grade, sum(j)::BIGINT AS joined, sum(x)::BIGINT AS "left" FROM ev GROUP BY month, grade
