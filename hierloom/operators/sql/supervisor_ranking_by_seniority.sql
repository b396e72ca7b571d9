-- Report A as documented.
WITH cur AS (SELECT * FROM org_history WHERE rpt_end_dt = DATE '9999-12-31'),
g AS (SELECT emp, grade FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY rpt_st_dt DESC NULLS LAST,
      grade DESC NULLS LAST) AS rn FROM cur) WHERE rn = 1),
sup AS (SELECT suprvsr AS emp, count(DISTINCT emp)::BIGINT AS num_of_reportees FROM cur
        WHERE emp IS NOT NULL AND suprvsr IS NOT NULL GROUP BY suprvsr
        HAVING count(*) FILTER (WHERE emp <> suprvsr) > 0),
j AS (SELECT emp, min(rpt_st_dt) AS joined FROM org_history GROUP BY emp)
SELECT g.emp, g.grade, s.num_of_reportees,
       row_number() OVER (PARTITION BY g.grade ORDER BY s.num_of_reportees DESC, j.joined NULLS LAST, g.emp)::BIGINT AS rank
FROM g JOIN sup s ON g.emp = s.emp JOIN j ON g.emp = j.emp
