"""hierloom: effective-dated organisation history and hierarchy reporting on Spark.

The library ingests employee-change events, merges them into a type-2
reporting history that stores each person's chain of supervisors, and
reports on that history (rankings, span of control, eligible supervisors,
joiners and leavers, workforce trends).  Every function takes and returns
DataFrames; only :mod:`hierloom.sources` and :mod:`hierloom.streaming`
touch storage.
"""

__all__ = ["schema", "session"]
