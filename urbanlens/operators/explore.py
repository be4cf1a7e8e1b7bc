"""Exploration: calendar counts, NULL and value shares, cross-tabs, histograms, top values, samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import parse_datetime


def with_date_parts(requests: DataFrame, date_col: str = "created_date") -> DataFrame:
    """Add ``created`` (parsed local time, NULL if unparsable), ``year``, ``day_of_year``,
    ``day_of_month`` and ``hour`` (0 to 23, 12 AM being 0)."""
    ts = parse_datetime(date_col)
    return requests.select(
        "*", ts.alias("created"), F.year(ts).alias("year"), F.dayofyear(ts).alias("day_of_year"),
        F.dayofmonth(ts).alias("day_of_month"), F.hour(ts).alias("hour"),
    )


def in_years(requests: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Rows created from ``first_year`` to ``last_year``, both included; either bound may be left out.

    Rows whose created date is missing or doesn't parse are dropped in any case.
    """
    year = F.year(parse_datetime("created_date"))
    kept = year.isNotNull()
    if first_year is not None:
        kept = kept & (year >= first_year)
    if last_year is not None:
        kept = kept & (year <= last_year)
    return requests.where(kept)


def count_by_date_part(requests: DataFrame, part: str, count_name: str) -> DataFrame:
    """Rows per value of a date part, over rows whose created date parses, all years pooled."""
    return (with_date_parts(requests.select("created_date")).where(F.col("created").isNotNull())
            .groupBy(F.col(part).cast("int").alias(part)).agg(F.count(F.lit(1)).alias(count_name)))


def null_fraction(df: DataFrame) -> DataFrame:
    """Share of NULL cells per column in one pass: ``(column_name, null_fraction)``."""
    shares = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(c) for c in df.columns])
    return shares.unpivot([], df.columns, "column_name", "null_fraction")


def value_share(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-NULL value; NULL rows count in the denominator only."""
    total = df.count()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(column, "count", F.try_divide(F.col("count"), F.lit(total).cast("double")).alias("share"))


def crosstab(df: DataFrame, row_col: str, col_col: str, count_name: str = "count") -> DataFrame:
    """Counts for every pair of a distinct ``row_col`` and a distinct ``col_col`` value, zeros included.

    Rows with a NULL in either column are dropped. ``row_col`` is the column with few values, such as
    inferred boroughs: they become the pivot's columns (Spark caps them at
    ``spark.sql.pivotMaxValues``), while ``col_col`` may hold any number of recorded texts.
    """
    kept = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    values = [r[0] for r in kept.select(row_col).distinct().orderBy(row_col).collect()]
    if not values:
        return kept.select(row_col, col_col, F.lit(0).cast("bigint").alias(count_name)).limit(0)
    labels = [f"_v{i}" for i in range(len(values))]
    wide = kept.groupBy(col_col).pivot(row_col, values).agg(F.count(F.lit(1)))
    name_of = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(labels[i]), F.lit(v))])
    long = wide.toDF(col_col, *labels).unpivot([col_col], labels, "_label", count_name)
    return long.select(name_of[F.col("_label")].alias(row_col), col_col, F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))


def non_null_counts(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL count of every other column per distinct non-NULL ``key``."""
    others = [c for c in df.columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in others])


def histogram(values: DataFrame, column: str, bins: int, count_name: str = "count") -> DataFrame:
    """Equal-width histogram from the minimum to the maximum, the last bin closed.

    Bin k covers ``[min + k w, min + (k + 1) w)`` with ``w = (max - min) / bins``; empty bins give 0.
    When every value is equal, all fall in bin 0 and both of its bounds equal that value. No values
    give no rows. The two bounds are computed first, then one grouped count.
    """
    x = F.col(column).cast("double")
    lo, hi = values.agg(F.min(x), F.max(x)).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, {count_name} bigint")
    width = (hi - lo) / bins
    if width > 0:
        k = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        k = F.lit(0)
    counts = values.where(x.isNotNull()).groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    b = F.col("bin")
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = F.when(F.lit(width) > 0, F.lit(lo) + b * F.lit(width)).otherwise(F.lit(lo))
    upper = F.when(F.lit(width) > 0, F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(width))
                   ).otherwise(F.lit(hi))
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties to the smaller value, with the NULL share.

    Each task keeps its own top ``k`` before the final merge, so only ``k`` rows per task move.
    """
    total, nulls = df.agg(F.count(F.lit(1)), F.count_if(F.col(column).isNull())).first()
    # Half-up rounding of the exact ratio to two places, in integer arithmetic.
    share = ((nulls * 200 + total) // (2 * total)) / 100 if total else None
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(column)))
    return top.select(rank.alias("rank"), column, "count", F.lit(share).cast("double").alias("null_share"))


def first_stored_key(scan: DataFrame, key: str = "unique_key") -> str | None:
    """The key of the first stored row: first file in path order, first row in it."""
    first = scan.where(F.col("_metadata.row_index") == 0).select(
        F.struct(F.col("_metadata.file_path").alias("f"), F.col(key).alias("k")).alias("s"))
    found = first.agg(F.min("s").alias("s")).first()["s"]
    return found["k"] if found else None


def first_rows(scan: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in stored order: files in path order, then rows in each file.

    ``scan`` must come straight from ``spark.read`` of Parquet files. No file gives more than ``n`` rows.
    """
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return scan.where(place[1] < n).orderBy(*place).limit(n)


def lookup_by_key(df: DataFrame, value: str | None, key: str = "unique_key") -> DataFrame:
    """Every row whose key equals ``value``; a plain filter, which the scan can use to skip data."""
    return df.where(F.col(key) == F.lit(value))


def exact_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed and input.

    Each row gets a 64-bit hash of the seed and its content. Rows whose hash falls below a threshold
    chosen to keep a little more than ``n`` rows are candidates; the ``n`` with the smallest hashes
    (ties broken by content) are returned. Identical rows share a hash, so a repeated row appears
    at most as often as it occurs. Only the candidates reach the final sort.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    total = df.count()
    if total <= n:
        return df
    h = F.xxhash64(F.lit(seed), *cols)
    keyed = df.select("*", h.alias("_h"))
    frac = min(1.0, (n + 6 * math.sqrt(n) + 100) / total)
    while True:
        threshold = int(-(2 ** 63) + frac * (2 ** 64))
        cand = keyed if frac >= 1.0 else keyed.where(F.col("_h") < F.lit(threshold))
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2)
    return cand.orderBy("_h", *cols).limit(n).drop("_h")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def table_shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)
