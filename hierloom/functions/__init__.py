"""Column expressions shared by the operators: grade order, date rules, checks."""

from hierloom.functions.checks import violation_codes
from hierloom.functions.grades import grade_ordinal, is_listed_grade

__all__ = [
    "grade_ordinal",
    "is_listed_grade",
    "violation_codes",
]
