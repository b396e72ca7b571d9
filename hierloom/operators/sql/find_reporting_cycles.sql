-- Employees on a current reporting loop, grouped by loop.
WITH RECURSIVE e AS (SELECT DISTINCT emp AS src, suprvsr AS dst FROM org_history
                     WHERE rpt_end_dt = DATE '9999-12-31' AND emp IS NOT NULL AND suprvsr IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src)
SELECT a.src AS emp, min(a.dst) AS group_id, count(*)::BIGINT AS group_size
FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src
