"""Keeping the reporting history up to date inside the stream consumer.

The history table is the state.  Each micro-batch's decoded events are merged
the sequenced way (no posting window), current paths are rebuilt, and the new
history is published as the snapshot named by the batch id.  The winning event
of every (emp, effective_dt) seen so far is kept in a second table, so a late
event that loses to an earlier-arrived one changes nothing; a batch adds only
the winners that it changed.  A batch that is complete in both tables is
skipped after a restart, and a batch is always recomputed from what was
published before it, so a replay gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hierloom.operators.hierarchy import rebuild_paths
from hierloom.operators.history import apply_versions, current_rows, winning_events
from hierloom.operators.lineage import broadcast_within, materialise
from hierloom.operators.records import decode_events
from hierloom.schema import EVENT_COLUMNS, HISTORY_COLUMNS, HISTORY_SCHEMA
from hierloom.sources import snapshots
from hierloom.streaming.state import read_upserted, upsert

WINNER_KEYS = ["emp", "effective_dt"]


def merge_batch(events: DataFrame, batch_id: int, opening: DataFrame, store: str) -> None:
    spark = events.sparkSession
    history_root, winners = f"{store}/history", f"{store}/winners"
    merged_before = snapshots.is_published(spark, history_root, batch_id)
    if merged_before and snapshots.is_published(spark, f"{winners}/changes", batch_id):
        return
    changed = materialise(winning_events(events).select(*EVENT_COLUMNS))
    known = read_upserted(spark, winners, WINNER_KEYS, below=batch_id)
    if known is not None:
        rivals = materialise(known.select(*EVENT_COLUMNS).join(broadcast_within(changed.select(*WINNER_KEYS)), WINNER_KEYS, "left_semi"))
        both = rivals.select(*EVENT_COLUMNS).unionByName(changed)
        changed = materialise(winning_events(both).select(*EVENT_COLUMNS).subtract(rivals.select(*EVENT_COLUMNS)))
    if not merged_before:
        base_version = snapshots.latest_version(spark, history_root, below=batch_id)
        base = opening if base_version is None else spark.read.schema(HISTORY_SCHEMA).parquet(
            snapshots.version_path(history_root, base_version))
        merged = rebuild_paths(apply_versions(base.select(*HISTORY_COLUMNS), changed)).select(*HISTORY_COLUMNS)
        snapshots.publish(merged, history_root, version=batch_id)
    upsert(changed, batch_id, winners, WINNER_KEYS)


def stream_merge_history(records: DataFrame, opening: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of decoded change records into the published history under ``store``."""
    events = decode_events(records)
    writer = (
        events.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, opening, store))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_history(spark: SparkSession, store: str) -> DataFrame:
    """Current rows of the newest published history: emp, grade, start, supervisor, path."""
    history = snapshots.read_published(spark, f"{store}/history", HISTORY_SCHEMA)
    return current_rows(history).select("emp", "grade", "rpt_st_dt", "suprvsr", "suprvsr_hier")
