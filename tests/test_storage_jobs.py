"""Jobs that store tables: save modes, snapshots, views, and topic tables of either shape."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from hierloom.operators import events
from hierloom.operators.history import merge_history_as_coded, merge_history_sequenced, sequence_versions
from hierloom.plans import jobs
from hierloom.schema import EVENT_SCHEMA, HISTORY_SCHEMA, OPEN_DATE
from hierloom.sources import tables
from hierloom.sources.writer import write_table
from hierloom.streaming.source import table_records


def test_save_modes(spark, tmp_path):
    target, two, one = str(tmp_path / "t"), spark.range(2), spark.range(1)
    write_table(two, target)
    with pytest.raises(AnalysisException):
        write_table(one, target)
    write_table(one, target, mode="ignore")
    assert spark.read.parquet(target).count() == 2
    write_table(one, target, mode="append")
    assert spark.read.parquet(target).count() == 3
    write_table(one, target, mode="overwrite")
    assert spark.read.parquet(target).count() == 1


def test_topic_table_as_file_or_folder(spark, root, tmp_path):
    one_file = f"{root}/sf0.001/change_records.parquet"
    folder = str(tmp_path / "change_records.parquet")
    spark.read.parquet(one_file).repartition(3).write.parquet(folder)
    read = []
    for i, path in enumerate((one_file, folder)):
        out = str(tmp_path / f"out{i}")
        query = table_records(spark, path).writeStream.option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start(out)
        query.awaitTermination()
        read.append(sorted(tuple(r) for r in spark.read.parquet(out).select("partition", "offset").collect()))
    assert read[0] == read[1] and len(read[0]) == spark.read.parquet(one_file).count()


def test_loads_views_and_differences(spark, root):
    folder = f"{root}/sf0.001"
    history, log = tables.read_history(spark, folder), tables.read_change_log(spark, folder)
    rows = history.count()
    assert jobs.seed_history_load(spark, folder).count() == rows
    assert jobs.write_table(spark, folder).count() == 2 * rows
    assert sorted(r.row_count for r in jobs.register_views(spark, folder).collect()) == sorted([rows, log.count()])
    coded = {tuple(r) for r in merge_history_as_coded(history, log, jobs.AS_OF).select(*HISTORY_SCHEMA.names).collect()}
    sequenced = {tuple(r) for r in merge_history_sequenced(history, log, jobs.AS_OF).select(*HISTORY_SCHEMA.names).collect()}
    assert jobs.merge_diff(spark, folder).count() == len(coded ^ sequenced)
    assert {tuple(r) for r in jobs.publish_history_snapshot(spark, folder).select(*HISTORY_SCHEMA.names).collect()} == sequenced


def test_next_starts_are_found_in_one_shuffle(spark, capsys):
    """Copies and rows without an employee are put in sequence, too; rows without a start stay."""
    days = [dt.date(2026, 1, n) for n in (1, 5, 9)]
    rows = [(emp, "G9", start, end, "E2", "E2") for emp in ("E1", None) for start, end in ((days[0], OPEN_DATE), (days[0], None), (days[2], OPEN_DATE), (None, None))]
    found = sequence_versions(spark.createDataFrame(rows + rows[:1], HISTORY_SCHEMA))
    ends = {(days[0], OPEN_DATE): dt.date(2026, 1, 8), (days[0], None): dt.date(2026, 1, 8)}
    expected = [(emp, "G9", start, ends.get((start, end), end), "E2", "E2") for emp, _, start, end, *_ in rows + rows[:1]]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    found.explain()
    # One to gather the starts of an employee, two to join them to the history.
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange hashpartitioning") <= 3


def test_log_rows_are_dealt_out_before_copies_are_counted(spark, capsys):
    """No task counts all rows of a file's block: those of one block come from several tasks' even shares."""
    rows = [("E1", "G8", None, "E2", None, None)] * 3 + [(None,) * 6] * 2
    compacted = events.dedupe_change_log(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert sorted(r["copies"] for r in compacted.collect()) == [2, 3]
    compacted.explain()
    steps = capsys.readouterr().out.split("Initial Plan")[-1].splitlines()
    last_count = max(i for i, step in enumerate(steps) if "HashAggregate" in step)
    assert any("Exchange" in step for step in steps[last_count:])
