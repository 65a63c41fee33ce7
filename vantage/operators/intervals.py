"""Joins on time: the latest row before a moment, and time spans that overlap.

Neither compares all rows of a key with each other, and neither keeps a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage import session

#: Levels of time cells: hours since the year 1, and twice as many at every further level.
LEVELS = 27


def latest_before(moments: DataFrame, events: DataFrame, key: str, moment: str, time: str, order: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """Add ``latest`` to every row of ``moments``: the last of ``events`` with its key at or before ``moment``, as a struct.

    Among events of the same ``time`` the one that is last by ``order`` counts. ``latest`` is
    null where there is none, or the key is null.

    Both tables are sorted together by key and time and cut into ranges, so that a frequent key
    spreads over many tasks. Each range carries its events forward to its own moments; the last
    event of every range is handed on to the later ranges of the key.
    """
    session.shared_dir(events.sparkSession)
    event = F.struct(F.col(time).alias("_at"), *order, *[c for c in events.columns if c not in order])
    asked = moments.select(F.col(key).alias("_key"), F.col(moment).alias("_time"), F.lit(1).alias("_side"), F.struct(*moments.columns).alias("_row"))
    known = events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), event.alias("_event"))
    rows = asked.unionByName(known, allowMissingColumns=True).filter((F.col("_side") == 1) | F.col("_key").isNotNull())
    # Without a number, adaptive execution fits the ranges to the data.
    place = [F.col(c) for c in ("_key", "_time", "_side", "_event")]
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *place).withColumn("_range", F.spark_partition_id())
    so_far = Window.partitionBy("_range", "_key").orderBy(*place[1:]).rowsBetween(Window.unboundedPreceding, 0)
    carried = ranged.withColumn("_latest", F.last("_event", ignorenulls=True).over(so_far)).checkpoint()
    ends = carried.groupBy("_key", "_range").agg(F.max("_event").alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("_handed", F.last("_end", ignorenulls=True).over(earlier)).filter("_handed IS NOT NULL").drop("_end")
    joined = carried.filter("_side = 1").join(handed, ["_key", "_range"], "left")
    return joined.select("_row.*", F.coalesce("_latest", "_handed").dropFields("_at").alias("latest"))


def _hour(time: Column) -> Column:
    return F.datediff(time, F.lit("0001-01-01").cast("date")) * 24 + F.hour(time)


def _cells_of(time: Column) -> Column:
    """The cell that holds a moment, on every level."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda level: F.struct(level.alias("level"), F.floor(_hour(time) / F.pow(F.lit(2), level)).alias("cell")))


def _cover(begin: Column, end: Column) -> Column:
    """Cells that cover a span without overlapping: two a level at most, however long it is."""
    last = F.coalesce(_hour(end) + 1, F.lit(1 << LEVELS))

    def on_level(level: Column) -> Column:
        width = F.pow(F.lit(2), level)
        low, high = F.ceil(_hour(begin) / width), F.floor(last / width)
        cells = [F.when((low < high) & (low % 2 == 1), low), F.when((low < high) & (high % 2 == 1), high - 1)]
        return F.transform(F.array_compact(F.array(*cells)), lambda cell: F.struct(level.alias("level"), cell.alias("cell")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), on_level))


def overlapping(left: DataFrame, right: DataFrame, on: str, begin: str = "begin", end: str = "end") -> DataFrame:
    """Pairs of rows, equal in ``on``, whose spans overlap: each as the structs ``left`` and ``right``, once.

    A null ``end`` is open. Spans that merely touch do not overlap.

    Of two spans that overlap, one begins within the other. Every beginning is looked up among
    the time cells that cover the other side's spans, so only spans near each other meet.
    """
    sides = {name: rows.select(on, F.struct(*rows.columns).alias(name)) for name, rows in (("left", left), ("right", right))}

    def begins_within(inner: str, outer: str, before: Column) -> DataFrame:
        points = sides[inner].withColumn("_cell", F.explode(_cells_of(F.col(f"{inner}.{begin}"))))
        spans = sides[outer].withColumn("_cell", F.explode(_cover(F.col(f"{outer}.{begin}"), F.col(f"{outer}.{end}"))))
        open_ = [F.col(f"{x}.{end}").isNull() | (F.col(f"{y}.{begin}") < F.col(f"{x}.{end}")) for x, y in ((inner, outer), (outer, inner))]
        return points.join(spans, [on, "_cell"]).filter(before & open_[0] & open_[1]).select("left", "right")

    starts = F.col(f"left.{begin}"), F.col(f"right.{begin}")
    return begins_within("left", "right", starts[1] <= starts[0]).unionByName(begins_within("right", "left", starts[0] < starts[1]))
