-- Report D for a run on 2026-03-16 over 30 days.
WITH r AS (SELECT *, min(rpt_st_dt) OVER (PARTITION BY emp) AS f, max(rpt_end_dt) OVER (PARTITION BY emp) AS l
           FROM org_history)
SELECT grade,
       count(*) FILTER (WHERE l BETWEEN DATE '2026-02-15' AND DATE '2026-03-16' AND rpt_end_dt = l)::BIGINT AS resigned,
       count(*) FILTER (WHERE f >= DATE '2026-02-15' AND rpt_st_dt = f)::BIGINT AS joined
FROM r GROUP BY grade
