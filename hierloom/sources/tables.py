"""Scans of the domain tables stored as Parquet datasets under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierloom.schema import EVENT_COLUMNS, HISTORY_COLUMNS

HISTORY_TABLE = "org_history"
CHANGE_LOG_TABLE = "change_log"
RECORDS_TABLE = "change_records"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy scan of ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective-dated reporting history, six columns in declared order."""
    return read_table(spark, data_dir, HISTORY_TABLE).select(*HISTORY_COLUMNS)


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only log of decoded change events."""
    return read_table(spark, data_dir, CHANGE_LOG_TABLE).select(*EVENT_COLUMNS)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages as read from the change topic."""
    return read_table(spark, data_dir, RECORDS_TABLE)


def register_views(history: DataFrame, events: DataFrame,
                   history_view: str = "reporting_history", events_view: str = "change_events") -> list[str]:
    """Expose the history and the event log as session views for ad hoc SQL."""
    history.createOrReplaceTempView(history_view)
    events.createOrReplaceTempView(events_view)
    return [events_view, history_view]
