"""Row ids, column selection and melting of wide text tables into cells."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

ALL_COLUMNS = ":all"

# Up to this many files, the per-file offsets table is shipped to every task.
OFFSETS_BROADCAST_MAX_FILES = 200_000


def spread(df: DataFrame, min_partitions: int | None = None, scan: DataFrame | None = None) -> DataFrame:
    """Round-robin repartition when the rows of ``df`` lie in too few partitions for the cluster's cores.

    Where ``df`` adds joins to a scan, pass that ``scan``, whose rows are cheaper to count.

    A large extract arrives in many file splits and is left as it is; a table stored as a few row groups
    would otherwise run all of its per-cell work in as many tasks. Such a table may still have many splits,
    most of them empty, so rows are counted: no partition may hold over twice a core's share.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    source = scan or df
    if source.rdd.getNumPartitions() >= target:
        sizes = source.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
        most, total = sizes.agg(F.max("n"), F.sum("n")).first()
        if not total or most * target <= 2 * total:
            return df
    return df.repartition(target)


def select_requested(df: DataFrame, requested: Sequence[str] | str) -> DataFrame:
    """Keep the requested columns that exist, matched case-sensitively, in the table's order.

    ``':all'`` keeps every column. Each name that is not a column is logged as a warning and
    skipped; a name requested twice is kept once.
    """
    if requested == ALL_COLUMNS or (not isinstance(requested, str) and list(requested) == [ALL_COLUMNS]):
        return df
    wanted = [requested] if isinstance(requested, str) else list(requested)
    present = set(df.columns)
    for name in dict.fromkeys(wanted):
        if name not in present:
            log.warning("requested column %r is not in the table; skipped", name)
    keep = [c for c in df.columns if c in set(wanted)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def _has_row_index(scan: DataFrame) -> bool:
    meta = scan.select("_metadata").schema[0].dataType
    return "row_index" in meta.fieldNames()


def with_row_index(scan: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a dense zero-based row id in stored order: files in path order, then rows in each file.

    ``scan`` must come straight from ``spark.read``. For Parquet the id is the file's offset plus
    the row's position in the file (``_metadata.row_index``), so it does not depend on how files
    are split into tasks. Per-file row counts are summed in path order into offsets; that table has
    one row per file. Formats without a row position (CSV) are first checkpointed to the shared
    folder with a monotonically increasing id, and positions are taken within each file block.
    """
    cols = [F.col(f"`{c}`") for c in scan.columns]
    if _has_row_index(scan):
        base = scan.select(*cols, F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_pos"))
        segment = ["_file"]
    else:
        ensure_checkpoint_dir(scan.sparkSession)
        base = scan.select(
            *cols, F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        ).checkpoint()
        first = base.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"))
        base = base.join(F.broadcast(first), ["_file", "_block"]).select(
            *[F.col(f"`{c}`") for c in scan.columns], "_file", "_block",
            (F.col("_mono") - F.col("_first")).alias("_pos"),
        )
        segment = ["_file", "_block"]
    sizes = base.groupBy(*segment).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*segment, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if len(scan.inputFiles()) <= OFFSETS_BROADCAST_MAX_FILES:
        offsets = F.broadcast(offsets)
    return base.join(offsets, segment).select(
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias(id_col), *[F.col(f"`{c}`") for c in scan.columns],
    )


def melt(df: DataFrame, id_cols: Sequence[str] = ("id",), columns: Sequence[str] | None = None) -> DataFrame:
    """One row per cell: ``(*id_cols, column_name, value)``, NULL cells kept as NULL values."""
    columns = [c for c in df.columns if c not in id_cols] if columns is None else list(columns)
    values = df.select(*id_cols, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    return values.unpivot(list(id_cols), columns, "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str], by_column: bool = True) -> DataFrame:
    """Cells per distinct value: ``([column_name,] value, cells)``, NULL being one value.

    Values are counted before any per-value work, so rules and parsers run once per distinct value.
    """
    cells = melt(df.select(*columns), id_cols=(), columns=columns)
    keys = ["column_name", "value"] if by_column else ["value"]
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("cells"))
