WITH spans AS (
    SELECT emp, min(rpt_st_dt) AS joined, max(rpt_end_dt) AS last_end FROM org_history WHERE emp IS NOT NULL GROUP BY emp
), people AS (
    SELECT s.emp, s.joined, s.last_end, max(h.grade) AS grade
    FROM spans s JOIN org_history h ON h.emp = s.emp AND h.rpt_st_dt = s.joined
    WHERE s.joined <= DATE '2026-03-16' AND s.last_end >= s.joined
    GROUP BY s.emp, s.joined, s.last_end
), periods AS (
    SELECT grade, (least(last_end, DATE '2026-03-16') - joined) // 30 AS period,
           count(*) AS employees, count(*) FILTER (WHERE last_end <= DATE '2026-03-16') AS leavers
    FROM people GROUP BY 1, 2
), risks AS (
    SELECT *, sum(employees) OVER (PARTITION BY grade ORDER BY period DESC) AS at_risk FROM periods
), curve AS (
    SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY grade ORDER BY period) AS retained FROM risks
)
SELECT grade, period, at_risk::BIGINT AS at_risk, leavers, retained FROM curve WHERE leavers > 0
