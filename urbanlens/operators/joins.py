"""Join helpers: size-checked broadcasts and a salted join for hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables below this many rows are shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after counting it; larger tables join by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def salted_sides(
    big: DataFrame, small: DataFrame, on: Sequence[str], hot_share: float = 0.001, buckets: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Both sides of ``salted_join`` with the column ``_salt``, to be joined on ``on`` and it."""
    on = list(on)
    threshold = max(1, int(big.count() * hot_share))
    hot = F.broadcast(
        big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(threshold))
        .select(*on, F.lit(True).alias("_hot"))
    )
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    # Rows with a NULL key find no partner anywhere, so they can go to any salt value.
    spread = F.coalesce(F.col("_hot"), reduce(or_, [F.col(c).isNull() for c in on]))
    big_s = (
        big.join(hot, on, "left")
        .withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    small_s = (
        small.join(hot, on, "left")
        .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                       .otherwise(F.array(F.lit(0)))))
        .withColumn("_salt", F.col("_salt").cast("long"))
        .drop("_hot")
    )
    return big_s, small_s


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_share: float = 0.001,
    buckets: int = 64,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``on``, splitting keys that hold many ``big`` rows.

    Keys whose ``big`` row count exceeds ``hot_share`` of all ``big`` rows are hot. Their ``big``
    rows are spread over ``buckets`` salt values by a hash of the whole row, and their ``small``
    rows are copied once per salt value, so no single task receives a hot key's rows. Other keys use
    salt 0 on both sides. The hot-key list holds at most ``1 / hot_share`` keys, so it is broadcast.
    Rows are neither dropped nor duplicated: the result equals the plain join. ``how`` is ``inner``
    or ``left`` (rows of ``big`` without a partner are kept once).
    """
    big_s, small_s = salted_sides(big, small, on, hot_share, buckets)
    return big_s.join(small_s, [*on, "_salt"], how).drop("_salt")
