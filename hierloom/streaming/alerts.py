"""Alerts from the change stream: several resignations under one supervisor, and teams left without a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hierloom.operators.events import is_resignation
from hierloom.operators.history import current_rows
from hierloom.operators.records import decode_events
from hierloom.streaming.state import read_upserted, run_batches, upsert

RESIGNATION_KEYS = ["suprvsr", "effective_dt", "emp"]
ALERT_KEYS = ["suprvsr", "window_end"]


def resignations(events: DataFrame) -> DataFrame:
    """(suprvsr, effective_dt, emp) of the resignations that name a supervisor, an emp and a day."""
    known = F.col("emp").isNotNull() & F.col("effective_dt").isNotNull() & (F.col("suprvsr") != "")
    return events.where(is_resignation(F.col("status")) & known).select(*RESIGNATION_KEYS).distinct()


def resignation_clusters(resigned: DataFrame, days: int = 30, least: int = 3) -> DataFrame:
    """Days on which at least ``least`` people had resigned under a supervisor in the last ``days`` days.

    Only days with a resignation are listed.  Each resignation counts on the
    ``days`` days from its own on, so no pairs of resignations are formed.
    """
    ends = resigned.select("suprvsr", F.col("effective_dt").alias("window_end")).distinct()
    counted = F.explode(F.sequence("effective_dt", F.date_add("effective_dt", days - 1)))
    return (
        resigned.select("suprvsr", "emp", counted.alias("window_end"))
        .join(ends, ALERT_KEYS, "left_semi")
        .groupBy(*ALERT_KEYS)
        .agg(F.count_distinct("emp").alias("resigned"))
        .where(F.col("resigned") >= least)
    )


def resignation_clusters_stream(records: DataFrame, table: str, checkpoint: str, days: int = 30, least: int = 3,
                                available_now: bool = True) -> StreamingQuery:
    """Keep the alerts in ``table`` up to date, whatever the order in which resignations arrive.

    Each batch stores its resignations and counts anew for the supervisors they
    name.  Counts never fall, so an alert is only ever added or raised.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        named = upsert(resignations(batch), batch_id, f"{table}/resignations", RESIGNATION_KEYS).select("suprvsr").distinct()
        known = read_upserted(batch.sparkSession, f"{table}/resignations", RESIGNATION_KEYS)
        alerts = resignation_clusters(known.join(named, "suprvsr", "left_semi").select(*RESIGNATION_KEYS), days, least)
        upsert(alerts, batch_id, f"{table}/alerts", ALERT_KEYS)

    return run_batches(decode_events(records), handle, checkpoint, "append", available_now)


def read_resignation_clusters(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, f"{table}/alerts", ALERT_KEYS).select(*ALERT_KEYS, "resigned")


ANSWER_KEYS = ["emp", "effective_dt", "names"]
OPEN_KEYS = ["suprvsr", "resigned_on", "emp"]


def _utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.max(timestamp)) / 86400).cast("int"))


def team_answers(events: DataFrame) -> DataFrame:
    """(emp, effective_dt, names) of the events that give an employee a supervisor, names, or end the need for one (NULL)."""
    resigned = F.coalesce(is_resignation(F.col("status")), F.lit(False))
    known = F.col("emp").isNotNull() & F.col("effective_dt").isNotNull() & (resigned | (F.col("suprvsr") != ""))
    return events.where(known).select("emp", "effective_dt", F.when(~resigned, F.col("suprvsr")).alias("names")).distinct()


def unanswered(pairs: DataFrame, answers: DataFrame, days: int) -> DataFrame:
    """The (suprvsr, resigned_on, emp) of ``pairs`` without an answer of emp within ``days`` days before or after."""
    near = F.col("effective_dt").between(F.date_sub("resigned_on", days), F.date_add("resigned_on", days))
    other = F.coalesce(F.col("names") != F.col("suprvsr"), F.lit(True))
    return pairs.join(answers.withColumnRenamed("emp", "_emp"), (F.col("emp") == F.col("_emp")) & near & other, "left_anti")


def unanswered_resignations_stream(records: DataFrame, history: DataFrame, table: str, checkpoint: str, days: int = 14,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep in ``table`` the reports of resigned supervisors who after ``days`` days still have no new one.

    A resignation is judged once the greatest record time has passed its last day for an
    answer.  An answer may arrive at any later time and closes the alert, so nothing is
    dropped as late.  A batch judges anew only the resignations that it brings or that
    fall due with it, and the employees it has answers of.
    """
    reports = current_rows(history).where(F.col("emp").isNotNull() & (F.col("suprvsr") != "")).select("suprvsr", "emp").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        leaving = batch.where(is_resignation(F.col("status")) & F.col("effective_dt").isNotNull()).select(
            F.col("emp").alias("suprvsr"), F.col("effective_dt").alias("resigned_on")).distinct()
        new = upsert(leaving.join(reports, "suprvsr", "left_semi"), batch_id, f"{table}/resignations", OPEN_KEYS[:2])
        answered = upsert(team_answers(batch), batch_id, f"{table}/answers", ANSWER_KEYS)
        earlier = read_upserted(spark, f"{table}/clock", ["clock"], below=batch_id)
        before = None if earlier is None else earlier.first()["day"]
        clock = batch.agg(_utc_day("timestamp").alias("day")).select(F.lit(0).alias("clock"), F.greatest("day", F.lit(before).cast("date")).alias("day"))
        now = upsert(clock, batch_id, f"{table}/clock", ["clock"]).first()["day"]

        last_day = F.date_add("resigned_on", days)
        falls_due = F.lit(True) if before is None else last_day >= F.lit(before)
        pairs = read_upserted(spark, f"{table}/resignations", OPEN_KEYS[:2]).where(last_day < F.lit(now)).join(reports, "suprvsr")
        touched = pairs.where(falls_due).select(*OPEN_KEYS).unionByName(
            pairs.join(new.select(*OPEN_KEYS[:2]), OPEN_KEYS[:2], "left_semi").select(*OPEN_KEYS)).unionByName(
            pairs.join(answered.select("emp"), "emp", "left_semi").select(*OPEN_KEYS)).distinct()
        left = unanswered(touched, read_upserted(spark, f"{table}/answers", ANSWER_KEYS), days).withColumn("unanswered", F.lit(True))
        judged = touched.join(left, OPEN_KEYS, "left").select(*OPEN_KEYS, F.col("unanswered").isNotNull().alias("unanswered"))
        upsert(judged, batch_id, f"{table}/alerts", OPEN_KEYS)

    return run_batches(decode_events(records, keep=("timestamp",)), handle, checkpoint, "append", available_now)


def read_unanswered_resignations(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, f"{table}/alerts", OPEN_KEYS).where("unanswered").select(*OPEN_KEYS)
