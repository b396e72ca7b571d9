"""Constraint checks of the history table, as comma-joined violation codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hierloom.functions.grades import is_listed_grade
from hierloom.schema import MAX_ID_LENGTH


def _code(condition: Column, code: str) -> Column:
    return F.when(condition, F.lit(code))


def violation_codes(emp: str = "emp", suprvsr: str = "suprvsr", grade: str = "grade",
                    not_null: tuple[str, ...] = ()) -> Column:
    """The codes that apply to a row, in declared order, joined by ','.

    ``emp_null``, ``emp_too_long`` and ``suprvsr_too_long`` (more than ten
    characters), ``grade_invalid`` (non-NULL and not exactly a listed grade),
    then ``<column>_null`` for each of ``not_null``.  '' when none applies.
    """
    checks = [
        _code(F.col(emp).isNull(), "emp_null"),
        _code(F.char_length(F.col(emp)) > MAX_ID_LENGTH, "emp_too_long"),
        _code(F.char_length(F.col(suprvsr)) > MAX_ID_LENGTH, "suprvsr_too_long"),
        _code(F.col(grade).isNotNull() & ~is_listed_grade(grade), "grade_invalid"),
    ]
    checks += [_code(F.col(c).isNull(), f"{c}_null") for c in not_null]
    return F.concat_ws(",", *checks)
