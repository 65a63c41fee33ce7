"""A table function that joins activity into sessions."""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row

# Ship this module's code with each task, so executors need only PySpark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = "user_id bigint, session bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint"


class Sessions:
    """For rows ``user_id, first, last, events`` of one user in order of time: one row per session.

    A row opens a new session when it begins more than ``pause`` seconds after the end of the one before it.
    Only the open session is kept in memory.
    """

    def __init__(self):
        self.number, self.open = 0, None

    def eval(self, pause: int, part: Row) -> Iterator[tuple]:
        if self.open and part["first"] - self.open[3] <= _dt.timedelta(seconds=pause):
            self.open = (*self.open[:3], max(self.open[3], part["last"]), self.open[4] + part["events"])
            return
        if self.open:
            yield self.open
        self.number += 1
        self.open = (part["user_id"], self.number, part["first"], part["last"], part["events"])

    def terminate(self) -> Iterator[tuple]:
        if self.open:
            yield self.open
