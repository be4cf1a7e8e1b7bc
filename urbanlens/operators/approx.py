"""Approximate summaries in bounded memory: distinct counts, frequent values and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.operators.cells import melt


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(column_name, distinct_estimate)``: HyperLogLog estimates of non-NULL distinct values.

    All columns are estimated in one aggregate. Each sketch holds ``2^lg_k`` registers (16 KB at
    the default), for a relative standard error of about ``1.04 / 2^(lg_k / 2)``, 0.8% at 14;
    small columns are counted exactly by the sketch's sparse mode.
    """
    # The sketch skips empty strings, so every value gets a one-character prefix.
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")), lg_k))
                   .cast("double").alias(c) for c in columns])
    return est.unpivot([], list(columns), "column_name", "distinct_estimate")


def approx_top_values(df: DataFrame, columns: Sequence[str], report_share: float = 0.03,
                      candidates: int = 40, tracked: int = 1000) -> DataFrame:
    """``(column_name, value, share)`` for values holding ``report_share`` or more of a column.

    One sketch per column tracks ``tracked`` values and names its ``candidates`` most frequent ones,
    whatever the number of tasks; they are then counted exactly. Its counts are off by at most about
    ``3.5 / tracked`` of the column, far less than ``report_share``.
    """
    cells = melt(df, id_cols=(), columns=list(columns)).where(F.col("value").isNotNull())
    top = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(value, {candidates}, {tracked})").alias("_top"))
    named = F.broadcast(top.select("column_name", "_total", F.explode("_top.item").alias("value")))
    hits = cells.join(named, ["column_name", "value"]).groupBy("column_name", "value", "_total").agg(F.count(F.lit(1)).alias("_n"))
    return hits.select("column_name", "value", (F.col("_n") / F.col("_total")).alias("share")).where(F.col("share") >= report_share)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``(column_name, q, value)``: ``percentile_approx`` with rank error at most ``n / accuracy``."""
    doubles = df.select(*[F.col(c).cast("double") for c in columns])
    cells = doubles.unpivot([], list(columns), "column_name", "v").where(F.col("v").isNotNull())
    q = cells.groupBy("column_name").agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"))
    return q.select("column_name", F.posexplode("qs").alias("k", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("k") + 1).alias("q"), "value")
