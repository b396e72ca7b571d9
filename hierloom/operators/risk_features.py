"""What was known of an employee on each cutoff day, computed for whole batches of employees at a time.

A batch holds one row per employee with three short lists: the versions, the
change events and the spans in which others reported to the employee.  All
days are counted from 1970-01-01.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Days that stand for a missing one: after, or before, every day of the calendar.
NEVER_BEGUN = 2**30
LONG_OVER = -(2**30)
# Kinds of change events that count as features of their own, and resignations.
SUPERVISOR_CHANGE, ROLE_CHANGE, TRANSFER, RESIGNATION = 1, 2, 3, 4


@dataclass(frozen=True)
class Examples:
    """The employees of a batch with a version valid on ``day``."""

    day: int
    rows: np.ndarray  # their places in the batch
    versions: np.ndarray  # places of the versions that count, among all of the batch
    features: np.ndarray  # one row each, in the order of FEATURES
    resigned: np.ndarray  # whether a resignation takes effect within the horizon


class _Lists:
    """A column of lists of structs, with each field as one flat array."""

    def __init__(self, column: pa.ListArray):
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype("int64")
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.items = column.flatten()

    def field(self, name: str) -> np.ndarray:
        return self.items.field(name).to_numpy(zero_copy_only=False)

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each list."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.ends] - sums[self.starts]

    def last(self, chosen: np.ndarray) -> np.ndarray:
        """The place of the last chosen item of each list, or -1."""
        reached = np.concatenate([[-1], np.maximum.accumulate(np.where(chosen, np.arange(len(chosen)), -1))])[self.ends]
        return np.where(reached >= self.starts, reached, -1)


def examples(batch: pa.RecordBatch, days: range, lookback: int, horizon: int) -> Iterator[Examples]:
    """The examples of each of ``days`` that has any."""
    versions, events, reports = (_Lists(batch.column(name)) for name in ("versions", "events", "reports"))
    start, end, copies, grade_no = (versions.field(name) for name in ("start", "end", "copies", "grade_no"))
    posted, effective, kind, repeats = (events.field(name) for name in ("posted", "effective", "kind", "copies"))
    since, until, people = (reports.field(name) for name in ("since", "until", "people"))
    first_start = start[np.minimum(versions.starts, max(len(start) - 1, 0))]
    for day in days:
        valid = (start <= day) & (end >= day)
        open_versions = versions.total(valid * copies)
        rows = np.flatnonzero(open_versions)
        if not len(rows):
            continue
        role = versions.last(valid)[rows]
        recent = (posted < day) & (posted >= day - lookback)
        last_event = events.last(recent)[rows]
        posted_last = posted[last_event] if len(posted) else last_event
        ahead = (kind == RESIGNATION) & (effective > day)
        features = [
            grade_no[role],
            grade_no[role] == 0,
            day - first_start[rows],
            day - start[role],
            versions.total((start <= day) * copies)[rows],
            open_versions[rows],
            reports.total(((since <= day) & (until >= day)) * people)[rows],
            events.total(recent * repeats)[rows],
            *(events.total((recent & (kind == which)) * repeats)[rows] for which in (SUPERVISOR_CHANGE, ROLE_CHANGE, TRANSFER)),
            np.where(last_event >= 0, day - posted_last, lookback + 1),
            events.total(ahead & (posted < day))[rows] > 0,
        ]
        resigned = events.total(ahead & (effective <= day + horizon))[rows] > 0
        yield Examples(day, rows, role, np.column_stack(features).astype("float64"), resigned)
