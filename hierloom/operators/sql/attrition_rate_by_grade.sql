-- Leavers over the year to 2026-03-16 relative to the mean headcount.
WITH r AS (SELECT *, max(rpt_end_dt) OVER (PARTITION BY emp) AS l FROM org_history),
lv AS (SELECT grade, count(*) AS n FROM (SELECT DISTINCT emp, grade FROM r
       WHERE l BETWEEN DATE '2025-03-17' AND DATE '2026-03-16' AND rpt_end_dt = l) GROUP BY grade),
hs AS (SELECT grade, count(DISTINCT emp) AS n FROM org_history
       WHERE rpt_st_dt <= DATE '2025-03-16' AND rpt_end_dt >= DATE '2025-03-16' GROUP BY grade),
he AS (SELECT grade, count(DISTINCT emp) AS n FROM org_history
       WHERE rpt_st_dt <= DATE '2026-03-16' AND rpt_end_dt >= DATE '2026-03-16' GROUP BY grade),
g AS (SELECT grade FROM lv UNION SELECT grade FROM hs UNION SELECT grade FROM he)
SELECT g.grade, coalesce(lv.n, 0)::BIGINT AS leavers, coalesce(hs.n, 0)::BIGINT AS headcount_start,
       coalesce(he.n, 0)::BIGINT AS headcount_end,
       CASE WHEN coalesce(hs.n, 0) + coalesce(he.n, 0) > 0
            THEN coalesce(lv.n, 0) / ((coalesce(hs.n, 0) + coalesce(he.n, 0)) / 2.0) END::DOUBLE AS attrition_rate
FROM g LEFT JOIN lv ON g.grade IS NOT DISTINCT FROM lv.grade
       LEFT JOIN hs ON g.grade IS NOT DISTINCT FROM hs.grade
       LEFT JOIN he ON g.grade IS NOT DISTINCT FROM he.grade
