-- Distinct log rows with their number of copies.
SELECT emp, grade, effective_dt, suprvsr, status, posted_dt, count(*)::BIGINT AS copies
FROM change_log GROUP BY ALL
