"""Streaming sources of raw change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierloom.schema import RECORD_SCHEMA


def kafka_records(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of one Kafka topic (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def table_records(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a Parquet table with the topic's columns, be it one file or a folder of part files.

    A streaming source takes a folder or a pattern, not a single file.  The pattern
    made here matches the table's own path alone, so either shape is read whole.
    """
    return file_records(spark, f"{table_path[:-1]}[{table_path[-1]}]", max_files_per_trigger)


def file_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Records landed as files with the topic's record columns; new files form new micro-batches."""
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
