-- Headcount per grade at each month end from April 2025 to March 2026.
WITH months AS (SELECT last_day(m)::DATE AS month_end
                FROM range(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m))
SELECT m.month_end, h.grade, count(DISTINCT h.emp)::BIGINT AS headcount
FROM months m JOIN org_history h ON h.rpt_st_dt <= m.month_end AND h.rpt_end_dt >= m.month_end
GROUP BY m.month_end, h.grade
