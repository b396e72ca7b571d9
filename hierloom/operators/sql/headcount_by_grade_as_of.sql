-- Distinct employees per grade valid on 2026-01-01.
SELECT grade, count(DISTINCT emp)::BIGINT AS headcount FROM org_history
WHERE rpt_st_dt <= DATE '2026-01-01' AND rpt_end_dt >= DATE '2026-01-01' GROUP BY grade
