"""Continuous ingestion of decoded change events into the partitioned event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hierloom.operators.records import decode_events
from hierloom.schema import EVENT_COLUMNS

EVENT_LOG_SCHEMA = ("emp string, grade string, effective_dt date, suprvsr string, status string, "
                    "batch_id bigint, posted_dt date")


def write_event_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Write one micro-batch to ``batch_id=<n>``, partitioned by posted_dt.

    Overwriting the batch's own folder makes a retried batch replace its
    earlier output instead of adding rows.  Rows are rebalanced by posting day
    first, so each day gets few files and a very busy day is still split.
    """
    rows = batch.select(*EVENT_COLUMNS).hint("rebalance", "posted_dt")
    rows.write.mode("overwrite").partitionBy("posted_dt").parquet(f"{log_path}/batch_id={batch_id}")


def ingest_change_stream(records: DataFrame, log_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Decode a stream of topic records and append every event to the log at ``log_path``."""
    events = decode_events(records)
    writer = (
        events.writeStream.foreachBatch(lambda df, batch_id: write_event_batch(df, batch_id, log_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The event log as appended by the ingestion, six columns."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(log_path).select(*EVENT_COLUMNS)
