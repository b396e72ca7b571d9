-- Per employee and issue, rows that break the documented version model.
WITH h AS (SELECT row_number() OVER () AS id, * FROM org_history),
flags AS (
  SELECT h.emp,
    (h.rpt_end_dt = DATE '9999-12-31' AND (SELECT count(*) FROM h o WHERE o.emp IS NOT DISTINCT FROM h.emp
                                           AND o.rpt_end_dt = DATE '9999-12-31') >= 2) AS multiple_open,
    (h.rpt_st_dt <= h.rpt_end_dt AND EXISTS (SELECT 1 FROM h o WHERE o.emp IS NOT DISTINCT FROM h.emp AND o.id <> h.id
        AND o.rpt_st_dt <= o.rpt_end_dt AND o.rpt_st_dt <= h.rpt_end_dt AND h.rpt_st_dt <= o.rpt_end_dt)) AS overlap,
    h.rpt_end_dt < h.rpt_st_dt AS end_before_start,
    h.rpt_st_dt IS NULL AS null_start,
    h.rpt_end_dt IS NULL AS null_end
  FROM h)
SELECT emp, issue, rows FROM (
  SELECT emp, 'multiple_open' AS issue, count(*) FILTER (WHERE multiple_open)::BIGINT AS rows FROM flags GROUP BY emp
  UNION ALL SELECT emp, 'overlap', count(*) FILTER (WHERE overlap) FROM flags GROUP BY emp
  UNION ALL SELECT emp, 'end_before_start', count(*) FILTER (WHERE end_before_start) FROM flags GROUP BY emp
  UNION ALL SELECT emp, 'null_start', count(*) FILTER (WHERE null_start) FROM flags GROUP BY emp
  UNION ALL SELECT emp, 'null_end', count(*) FILTER (WHERE null_end) FROM flags GROUP BY emp)
WHERE rows > 0
