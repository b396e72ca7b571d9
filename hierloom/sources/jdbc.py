"""Relational-database access over JDBC: partitioned reads, pushed-down queries, writes.

The caller supplies the connection options (url, driver, user, password).
Reads split into parallel range scans on a numeric or date column; a report
can be pushed to the database whole so that only its result rows travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, options: dict[str, str], table: str,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None) -> DataFrame:
    """Every row of ``table`` exactly once, split into ``num_partitions`` range reads.

    Range bounds only decide the split; rows outside them go to the first and
    last partitions, so nothing is lost whatever the bounds.
    """
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def read_query(spark: SparkSession, options: dict[str, str], sql: str) -> DataFrame:
    """The result of ``sql`` evaluated inside the database."""
    return spark.read.format("jdbc").options(**options).option("query", sql).load()


def append(df: DataFrame, options: dict[str, str], table: str) -> None:
    """Append rows; the first append creates the table."""
    df.write.format("jdbc").options(**options).option("dbtable", table).mode("append").save()


def overwrite(df: DataFrame, options: dict[str, str], table: str, truncate: bool = False) -> None:
    """Replace the table's contents: drop and recreate it, or truncate when asked."""
    (
        df.write.format("jdbc").options(**options).option("dbtable", table)
        .option("truncate", "true" if truncate else "false")
        .mode("overwrite").save()
    )


def joiners_leavers_sql(table: str, as_of: str, days: int = 30) -> str:
    """Report D as one query the database evaluates; only its result rows are read back."""
    return f"""
SELECT h.grade AS grade,
       SUM(CASE WHEN b.last_end BETWEEN DATE '{as_of}' - {days - 1} AND DATE '{as_of}'
                 AND h.rpt_end_dt = b.last_end THEN 1 ELSE 0 END) AS resigned,
       SUM(CASE WHEN b.first_start >= DATE '{as_of}' - {days - 1}
                 AND h.rpt_st_dt = b.first_start THEN 1 ELSE 0 END) AS joined
FROM {table} h
LEFT JOIN (SELECT emp, MIN(rpt_st_dt) AS first_start, MAX(rpt_end_dt) AS last_end
           FROM {table} GROUP BY emp) b ON h.emp = b.emp
GROUP BY h.grade"""
