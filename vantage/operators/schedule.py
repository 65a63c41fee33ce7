"""Definitions whose own schedule asks for a refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.operators.ledger import marker_name


def latest_slot(frequency: Column, moment: Column) -> Column:
    """The last scheduled start at or before a moment: the full hour, midnight, or the midnight that begins Sunday; else null."""
    day = F.date_trunc("day", moment).cast("timestamp_ntz")
    sunday = F.date_sub(moment, F.dayofweek(moment) - 1).cast("timestamp_ntz")
    hour = day + F.make_dt_interval(hours=F.hour(moment))
    return F.when(frequency == "hourly", hour).when(frequency == "daily", day).when(frequency == "weekly", sunday)


def due_definitions(configs: DataFrame, markers: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """``name, frequency, last_done, slot`` of every definition that has not been completed since its last scheduled start.

    A definition that runs once is due until it is completed. ``as_of`` is the latest completion unless given. Times are read without a time zone.
    """
    done = markers.groupBy(marker_name(F.col("path")).alias("name")).agg(F.max("written_at").alias("last_done"))
    now = markers.agg(F.max("written_at").alias("_now")) if as_of is None else markers.sparkSession.createDataFrame([(as_of,)], "_now timestamp_ntz")
    rows = configs.select("name", "frequency").join(done, "name", "left").crossJoin(now)
    rows = rows.withColumn("slot", latest_slot(F.col("frequency"), F.col("_now").cast("timestamp_ntz")))
    missed = F.col("slot").isNotNull() & (F.col("last_done").isNull() | (F.col("last_done") < F.col("slot")))
    return rows.filter(missed | ((F.col("frequency") == "once") & F.col("last_done").isNull())).select("name", "frequency", "last_done", "slot")
