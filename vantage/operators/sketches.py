"""Approximate monitoring statistics of result tables and exports.

Each uses Spark's mergeable aggregates (theta sketches, quantile summaries), so
the work is one map-side combined pass whatever the skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct(df: DataFrame, group: str, col: str, size: int = 14) -> DataFrame:
    """Per group, an estimate of the number of distinct ``col`` values.

    A theta sketch keeps ``2**size`` hashes: exact up to about that many values,
    within 1% beyond.
    """
    sketch = F.theta_sketch_agg(col, size)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("est_keys"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """``p, value`` for each probability over the finite, non-null values.

    The rank error is at most ``1 / accuracy`` of the count.
    """
    x = F.col(col)
    finite = df.filter(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    q = finite.agg(F.percentile_approx(x, list(probs), accuracy).alias("q"))
    p = F.array(*[F.lit(float(v)) for v in probs])
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(p, F.col("i") + 1).alias("p"), "value"
    )


def heavy_keys(df: DataFrame, col: str, share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their row counts.

    Counts are exact per key (a map-side combined group-by); the threshold sits
    between the share that must be reported (1%) and the share that must not
    (0.5%). Null is its own key.
    """
    n = df.count()
    counts = df.groupBy(col).agg(F.count("*").alias("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(share * n))
