"""The declared grade order as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hierloom.schema import GRADES


def grade_ordinal(grade: Column | str) -> Column:
    """1 for exactly 'G8' up to 11 for 'G18'; NULL for any other text or NULL.

    Case and blanks count, so 'g12' and ' G9' have no place in the order.
    """
    col = F.col(grade) if isinstance(grade, str) else grade
    position = F.array_position(F.array(*[F.lit(g) for g in GRADES]), col)
    return F.nullif(position, F.lit(0)).cast("int")


def is_listed_grade(grade: Column | str, grades: list[str] = GRADES) -> Column:
    """True when the grade is exactly one of ``grades``; NULL grade gives False."""
    col = F.col(grade) if isinstance(grade, str) else grade
    return F.coalesce(col.isin(*grades), F.lit(False))
