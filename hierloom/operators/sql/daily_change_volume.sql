-- Events and distinct employees per posting day and status.
SELECT posted_dt, status, count(*)::BIGINT AS events, count(DISTINCT emp)::BIGINT AS employees
FROM change_log GROUP BY posted_dt, status
