-- One row per distinct non-empty value: its earliest record and number of copies.
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       value, count(*)::BIGINT AS copies
FROM change_records WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value
