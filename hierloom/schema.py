"""Schemas and fixed values of the organisation-history data model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Marker end date of a version that is still current.
OPEN_DATE = _dt.date(9999, 12, 31)

# The declared grade list, lowest first.
GRADES = ["G8", "G9", "G10", "G11", "G12", "G13", "G14", "G15", "G16", "G17", "G18"]

# Grades that make an employee eligible to supervise.
ELIGIBLE_GRADES = ["G10", "G11", "G12", "G13", "G14", "G15", "G16", "G17", "G18"]

# Longest employee or supervisor id the history table accepts.
MAX_ID_LENGTH = 10

# Status value that marks a resignation (compared after upper-casing).
RESIGNED = "RESIGNED"

HISTORY_COLUMNS = ["emp", "grade", "rpt_st_dt", "rpt_end_dt", "suprvsr", "suprvsr_hier"]
EVENT_COLUMNS = ["emp", "grade", "effective_dt", "suprvsr", "status", "posted_dt"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("emp", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("effective_dt", T.DateType()),
        T.StructField("suprvsr", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("posted_dt", T.DateType()),
    ]
)

# The same six fields with dates kept as text, for decoders that apply
# their own date rules.
EVENT_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in EVENT_SCHEMA.fields])

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("emp", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("rpt_st_dt", T.DateType()),
        T.StructField("rpt_end_dt", T.DateType()),
        T.StructField("suprvsr", T.StringType()),
        T.StructField("suprvsr_hier", T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
