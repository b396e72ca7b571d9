"""Stateful streaming jobs: latest state per employee, daily volume, retry removal.

Each keeps its running aggregate in Spark's checkpointed state store (partial
aggregation happens before the shuffle, so a hot employee does not reach one
task whole).  A micro-batch writes only the keys that it updated; readers take
the newest row of each key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hierloom.operators.ordering import first_per_group
from hierloom.operators.records import decode_events
from hierloom.schema import EVENT_COLUMNS
from hierloom.sources import snapshots

# Batches whose changes are stored apart before they are folded into one table.
COMPACT_AFTER = 20
# Keeps state on the executors' disks, so it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

VOLUME_KEYS = ["posted_dt", "status"]
COUNTER_KEYS = [*VOLUME_KEYS, "emp"]


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(batch: DataFrame, batch_id: int, table: str, keys: list[str], compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Store a batch's rows as the newest of their ``keys`` in ``table`` and return them as stored.

    Only the batch's rows are written, to ``table``/changes.  Every
    ``compact_after`` batches, the table as a whole goes to ``table``/base, so
    readers merge few batches.  A batch already stored is left alone, so a
    replayed batch changes nothing.
    """
    spark, changes = batch.sparkSession, f"{table}/changes"
    if not snapshots.is_published(spark, changes, batch_id):
        snapshots.publish(batch, changes, version=batch_id)
    base = snapshots.latest_version(spark, f"{table}/base")
    if batch_id - (-1 if base is None else base) >= compact_after:
        snapshots.publish(read_upserted(spark, table, keys), f"{table}/base", version=batch_id)
    return spark.read.parquet(snapshots.version_path(changes, batch_id))


def read_upserted(spark: SparkSession, table: str, keys: list[str], below: int | None = None) -> DataFrame | None:
    """The newest row of every key in ``table``, or None if it holds no batch.

    With ``below``, the table as it stood before that batch.
    """
    base = snapshots.latest_version(spark, f"{table}/base", below)
    changes = snapshots.published_versions(spark, f"{table}/changes")
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(snapshots.version_path(f"{table}/base", base)).withColumn("v", F.lit(base)))
    if changes is not None:
        later = changes.where(F.col("version") > F.lit(-1 if base is None else base))
        if below is not None:
            later = later.where(F.col("version") < below)
        # One row per batch since the last compaction.
        paths = [row["location"] for row in later.select("location").distinct().collect()]
        if paths:
            parts.append(spark.read.option("basePath", f"{table}/changes").parquet(*paths))
    if not parts:
        return None
    return first_per_group(reduce(DataFrame.unionByName, parts), keys, [F.col("v").desc()]).drop("v")


def run_batches(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _event_rank() -> Column:
    """Sort key of an event: latest posting, latest effective date, then status, supervisor, grade; NULLs last."""
    def date_desc(name: str) -> list[Column]:
        return [F.col(name).isNull(), -F.unix_date(F.col(name))]

    def text_asc(name: str) -> list[Column]:
        return [F.col(name).isNull(), F.col(name)]

    parts = date_desc("posted_dt") + date_desc("effective_dt") + text_asc("status") + text_asc("suprvsr") \
        + text_asc("grade")
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)], F.struct(*EVENT_COLUMNS).alias("event"))


def latest_state_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per employee, the first event in latest-event order, whatever the arrival order."""
    events = decode_events(records).where(F.col("emp").isNotNull())
    latest = events.groupBy("emp").agg(F.min(_event_rank()).alias("best")).select("best.event.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, ["emp"])

    return run_batches(latest, handle, checkpoint, "update", available_now)


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, ["emp"]).select(*EVENT_COLUMNS)


def daily_volume_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Events and distinct employees per posting day and status, late records included.

    The state holds one counter per (day, status, emp).  Each batch upserts the
    counters it changed into ``table``/detail, and the days and statuses they
    belong to into ``table``/result.
    """
    events = decode_events(records)
    counters = events.groupBy(*COUNTER_KEYS).agg(F.count(F.lit(1)).alias("events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = upsert(batch, batch_id, f"{table}/detail", COUNTER_KEYS).select(*VOLUME_KEYS).distinct()
        detail = read_upserted(batch.sparkSession, f"{table}/detail", COUNTER_KEYS)
        result = detail.join(changed, _null_safe_keys(detail, changed, VOLUME_KEYS), "left_semi").groupBy(*VOLUME_KEYS).agg(
            F.sum("events").cast("bigint").alias("events"),
            F.count("emp").cast("bigint").alias("employees"),
        )
        upsert(result, batch_id, f"{table}/result", VOLUME_KEYS)

    return run_batches(counters, handle, checkpoint, "update", available_now)


def read_daily_volume(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, f"{table}/result", VOLUME_KEYS).select(*VOLUME_KEYS, "events", "employees")


def dedupe_records_stream(records: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Pass each distinct message value on once, keeping its earliest record.

    ``table``/distinct holds, per value, the record with the least timestamp,
    partition and offset and the number of copies; ``table``/emitted receives
    each value the first time it is seen.
    """
    valued = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    first = valued.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    ).select("first.partition", "first.offset", "value", "copies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = upsert(batch, batch_id, f"{table}/distinct", ["value"])
        known = read_upserted(batch.sparkSession, f"{table}/distinct", ["value"], below=batch_id)
        if known is not None:
            fresh = fresh.join(known.select("value"), "value", "left_anti")
        fresh.select("partition", "offset", "value").write.mode("overwrite").parquet(
            f"{table}/emitted/batch_id={batch_id}")

    return run_batches(first, handle, checkpoint, "update", available_now)


def read_distinct_records(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, f"{table}/distinct", ["value"]).select("partition", "offset", "value", "copies")
