"""Orders of changes that many careers share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer than any career, so that no pattern is cut off.
ANY_LENGTH = 1_000_000


def common_career_sequences(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(sequence, length, employees, share) of the orders of two or more changes that many employees went through.

    A change is a status with a grade, such as ROLE_CHANGE:G12, in upper case without
    surrounding blanks.  An employee follows a sequence if the changes took effect on
    ever later days, with others in between or not.  Listed are the sequences that at
    least ``min_share`` of all employees with a change follow.
    """
    known = events.where(F.col("emp").isNotNull() & F.col("effective_dt").isNotNull() & F.col("status").isNotNull() & F.col("grade").isNotNull())
    item = F.concat_ws(":", F.upper(F.trim("status")), F.upper(F.trim("grade")))
    days = known.groupBy("emp", "effective_dt").agg(F.collect_set(item).alias("items"))
    careers = days.groupBy("emp").agg(F.sort_array(F.collect_list(F.struct("effective_dt", "items"))).alias("days")).select(
        F.col("days.items").alias("sequence"))
    people = careers.count()
    if not people:
        return events.sparkSession.createDataFrame([], "sequence string, length bigint, employees bigint, share double")
    found = PrefixSpan(minSupport=min_share, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(careers)
    # Changes of one day stand in one element; only steps from day to day are asked for.
    steps = found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda items: F.size(items) == 1))
    return steps.select(
        F.array_join(F.flatten("sequence"), " > ").alias("sequence"), F.size("sequence").cast("bigint").alias("length"),
        F.col("freq").cast("bigint").alias("employees"), (F.col("freq") / people).alias("share"))
