-- First start, last end and version count per employee.
SELECT emp, min(rpt_st_dt) AS first_start, max(rpt_end_dt) AS last_end, count(*)::BIGINT AS versions
FROM org_history GROUP BY emp
