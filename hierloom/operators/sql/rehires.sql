-- Resignations followed by a later version of the same employee.
SELECT r.emp, r.rpt_end_dt AS resigned_on, min(h.rpt_st_dt) AS rehired_on,
       (min(h.rpt_st_dt) - r.rpt_end_dt)::BIGINT AS gap_days
FROM (SELECT DISTINCT emp, rpt_end_dt FROM org_history WHERE rpt_st_dt IS NOT NULL AND rpt_st_dt = rpt_end_dt) r
JOIN org_history h ON h.emp IS NOT DISTINCT FROM r.emp AND h.rpt_st_dt > r.rpt_end_dt
GROUP BY r.emp, r.rpt_end_dt
