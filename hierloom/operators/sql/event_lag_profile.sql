-- Back-dated (over 14 days), future-dated and undated events per posting day.
SELECT posted_dt, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE effective_dt < posted_dt - 14)::BIGINT AS backdated,
       count(*) FILTER (WHERE effective_dt > posted_dt)::BIGINT AS future_dated,
       count(*) FILTER (WHERE effective_dt IS NULL)::BIGINT AS undated
FROM change_log GROUP BY posted_dt
