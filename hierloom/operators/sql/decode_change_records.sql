-- Topic records decoded into six event fields; anything but a JSON object gives NULLs.
WITH t AS (SELECT "partition", "offset", decode(value) AS txt FROM change_records),
v AS (SELECT "partition", "offset", CASE WHEN json_valid(txt) THEN txt END AS js FROM t),
o AS (SELECT "partition", "offset", CASE WHEN json_type(js) = 'OBJECT' THEN js END AS txt,
             coalesce(json_type(js) = 'OBJECT', false) AS ok FROM v),
f AS (SELECT "partition", "offset",
        CASE WHEN ok THEN json_extract_string(txt, '$.emp') END AS emp,
        CASE WHEN ok THEN json_extract_string(txt, '$.grade') END AS grade,
        CASE WHEN ok THEN trim(json_extract_string(txt, '$.effective_dt')) END AS eff,
        CASE WHEN ok THEN json_extract_string(txt, '$.suprvsr') END AS suprvsr,
        CASE WHEN ok THEN json_extract_string(txt, '$.status') END AS status,
        CASE WHEN ok THEN trim(json_extract_string(txt, '$.posted_dt')) END AS posted FROM o)
SELECT "partition", "offset", emp, grade,
  CASE WHEN regexp_matches(eff, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
       THEN try_cast(regexp_extract(eff, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS effective_dt,
  suprvsr, status,
  CASE WHEN regexp_matches(posted, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
       THEN try_cast(regexp_extract(posted, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) END AS posted_dt
FROM f
