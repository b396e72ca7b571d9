-- Versions valid on 2026-01-01, both ends inclusive.
SELECT * FROM org_history WHERE rpt_st_dt <= DATE '2026-01-01' AND rpt_end_dt >= DATE '2026-01-01'
