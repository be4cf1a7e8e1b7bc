"""Cell profiling: base type, dominant type per column, and the semantic verdict of every cell."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.functions import rules as R
from urbanlens.operators.cells import value_counts
from urbanlens.operators.joins import broadcast_if_small


def with_base_type(cells: DataFrame, value_col: str = "value") -> DataFrame:
    return with_cell_parts(cells, value_col).drop(*HELPERS)


# Helper columns computed once per cell for the rules; dropped from every result.
HELPERS = ["_ts", "_num", "_int"]


def with_cell_parts(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``base_type`` and the parsed time, number and integer of each cell in one projection."""
    v = F.col(value_col)
    # The parsed time is its own projection, so the base type below reads it instead of parsing again.
    with_ts = cells.select("*", ct.parse_datetime(v).alias("_ts"))
    ts = F.col("_ts")
    bt = (F.when(v.rlike(ct.INT_PATTERN), F.lit("int")).when(v.rlike(ct.FLOAT_PATTERN), F.lit("float"))
          .when(ts.isNotNull(), F.lit("datetime")).otherwise(F.lit("string")))
    return with_ts.select(
        *[F.col(f"`{c}`") for c in cells.columns], bt.alias("base_type"), ts,
        F.when(bt.isin("int", "float"), ct.strip_space(v).try_cast("double")).alias("_num"),
        F.when(bt == "int", ct.strip_space(v).try_cast("bigint")).alias("_int"),
    )


def _cell(value_col: str = "value", base_col: str = "base_type", member: Column | None = None) -> R.Cell:
    return R.Cell(F.col(value_col), F.col(base_col), F.lit(False) if member is None else member,
                  int_value=F.col("_int"), number=F.col("_num"), timestamp=F.col("_ts"))


def dominant_types(typed_cells: DataFrame) -> DataFrame:
    """Per column: ``(column_name, cells, dominant_base_type, dominant_cells)``.

    Counts per (column, base type) are combined inside each task before the shuffle, so the shuffle
    carries at most four rows per column per task. Ties go to int, float, datetime, string.
    """
    counts = typed_cells.groupBy("column_name", "base_type").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), ct.type_priority("base_type").alias("p"),
                          F.col("base_type").alias("t")))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("cells"), best.alias("w"),
    ).select("column_name", F.col("cells").cast("bigint"), F.col("w.t").alias("dominant_base_type"),
             (-F.col("w.neg")).cast("bigint").alias("dominant_cells"))


def with_zip_member(df: DataFrame, zip_set: DataFrame, value_col: str = "value",
                    base_col: str = "base_type") -> DataFrame:
    """Add ``zip_member``: the cell is an ``int`` whose value is in the postal code set.

    The ZIP set is a small list of the state's codes; it is broadcast after a row count.
    """
    z = broadcast_if_small(zip_set.select(F.col("zip").cast("bigint").alias("_zip")))
    key = F.col("_int") if "_int" in df.columns else F.when(F.col(base_col) == "int", ct.int_value(value_col))
    return (df.join(z, key == F.col("_zip"), "left")
            .withColumn("zip_member", F.col("_zip").isNotNull()).drop("_zip"))


def apply_rules(df: DataFrame, rules: Sequence[R.Rule], value_col: str = "value",
                base_col: str = "base_type") -> DataFrame:
    """Add ``semantic_type`` and ``is_valid`` from the first matching rule."""
    member = F.col("zip_member") if "zip_member" in df.columns else F.lit(False)
    v = R.chain(rules, _cell(value_col, base_col, member))
    return df.withColumn("_v", v).select(
        *[c for c in df.columns if c not in ["zip_member", *HELPERS]],
        F.col("_v.semantic_type").alias("semantic_type"), F.col("_v.is_valid").alias("is_valid"),
    )


def profile_cells(cells: DataFrame, zip_set: DataFrame, rules: Sequence[R.Rule] | None = None) -> DataFrame:
    """Profile melted cells ``(id, column_name, value)``.

    Cells whose base type is not their column's dominant type are ``('unknown', 'n/a')``; the others
    take the first matching rule of ``rules`` (the built-in chain by default). The dominant-type table
    has one row per column and is broadcast back to the cells.
    """
    rules = R.default_chain() if rules is None else list(rules)
    dominant = F.broadcast(dominant_types(with_base_type(cells)).select("column_name", "dominant_base_type"))
    joined = with_zip_member(with_cell_parts(cells).join(dominant, "column_name"), zip_set)
    verdict = F.when(F.col("base_type") != F.col("dominant_base_type"), R.fixed_verdict(R.UNKNOWN)).otherwise(
        R.chain(rules, _cell(member=F.col("zip_member"))))
    return joined.withColumn("_v", verdict).select(
        "id", "column_name", "value", "base_type",
        F.col("_v.semantic_type").alias("semantic_type"), F.col("_v.is_valid").alias("is_valid"),
    )


def verdict_counts(cells: DataFrame, zip_set: DataFrame, rules: Sequence[R.Rule] | None = None) -> DataFrame:
    """The profile of ``cells`` (column_name, value) summed up, in one pass over them.

    With a column ``cells``, as ``value_counts`` adds it, each row stands for that many cells.

    Cells are counted per column, base type and the verdict that they get if their type turns out to be
    the dominant one. The dominant types follow from these few counts, and cells of others become
    ``('unknown', 'n/a')``. Returns column_name, base_type, ``dominant_base_type``, semantic_type,
    is_valid, ``cells``, ``nulls`` and ``values``, the number of rows with a value.
    """
    rules = R.default_chain() if rules is None else list(rules)
    typed = with_zip_member(with_cell_parts(cells), zip_set)
    n = F.col("cells") if "cells" in cells.columns else F.lit(1)
    judged = typed.select("column_name", "value", "base_type", n.alias("n"), R.chain(rules, _cell(member=F.col("zip_member"))).alias("v"))
    counts = judged.groupBy("column_name", "base_type", "v").agg(
        F.sum("n").alias("cells"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("values"))
    sized = counts.withColumn("_n", F.sum("cells").over(Window.partitionBy("column_name", "base_type")))
    best = F.min(F.struct(-F.col("_n"), ct.type_priority("base_type"), F.col("base_type").alias("t")))
    ranked = sized.withColumn("dominant_base_type", best.over(Window.partitionBy("column_name"))["t"])
    v = F.when(F.col("base_type") == F.col("dominant_base_type"), F.col("v")).otherwise(R.fixed_verdict(R.UNKNOWN))
    return ranked.withColumn("v", v).select("column_name", "base_type", "dominant_base_type", "v.*", "cells", "nulls", "values")


def check_values(values: DataFrame, rules: Sequence[R.Rule], zip_set: DataFrame | None = None) -> DataFrame:
    """Base type and verdict for distinct values ``(…, value, …)`` under a rule chain."""
    typed = with_cell_parts(values)
    if zip_set is not None:
        typed = with_zip_member(typed, zip_set)
    return apply_rules(typed, rules)


def check_columns(table: DataFrame, rules: Mapping[str, Sequence[R.Rule]], zip_set: DataFrame) -> DataFrame:
    """Judge every cell of a column by the rules meant for it, whatever the column's dominant type.

    One row per column of ``rules``: the rules' names, the cells that are ``missing`` (NULL or a text that
    stands for it), ``valid``, ``invalid`` or ``unmatched``, and the most frequent value that is neither
    missing nor valid. The first matching rule decides. Values are judged once each, not once per row.
    """
    named = table.sparkSession.createDataFrame(
        [(c, ", ".join(r.name for r in own)) for c, own in rules.items()], "column_name string, rule string")
    typed = with_zip_member(with_cell_parts(value_counts(table, list(rules))), zip_set)
    cell = _cell(member=F.col("zip_member"))
    by_rules = groupby(sorted(rules, key=lambda c: list(map(id, rules[c]))), lambda c: rules[c])  # each chain once
    verdict = F.coalesce(*[F.when(F.col("column_name").isin(*columns), R.chain(own, cell)["is_valid"]) for own, columns in by_rules])
    missing = F.col("value").isNull() | F.col("value").isin(*R.NULL_TOKENS)
    judged = typed.select("column_name", "value", "cells", F.when(missing, "missing").otherwise(verdict).alias("verdict"))

    def total(wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col("cells"))), F.lit(0)).cast("long")

    kind = F.col("verdict")
    offender = F.min(F.when(~kind.isin("missing", "valid"), F.struct((-F.col("cells")).alias("most"), "value")))
    counted = judged.groupBy("column_name").agg(
        total(kind == "missing").alias("missing"), total(kind == "valid").alias("valid"), total(kind == "invalid").alias("invalid"),
        total(~kind.isin("missing", "valid", "invalid")).alias("unmatched"), offender["value"].alias("top_offender"),
    )
    return F.broadcast(named).join(counted, "column_name", "left").fillna(0)
