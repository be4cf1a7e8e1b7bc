"""Request versions and validation: one newest row per key, and quarantine with reason codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.functions import rules as R
from urbanlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.session import stored

# Reason codes, in the order they are listed for a row.
REASONS = ["bad_key", "bad_created_date", "closed_before_created", "bad_zip", "bad_coordinates"]


def _version_order(columns: list[str]) -> tuple[F.Column, list[str]]:
    """The order in which versions of one key compete: latest parsed closed date, then the greatest
    status, then the greatest other values in table order. NULL (or an unparsable date) is lowest."""
    rest = [c for c in columns if c != "status"]
    return F.struct(
        ct.parse_datetime("closed_date").alias("_closed"), F.col("status").alias("_status"),
        *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)],
    ), rest


def newest_versions(requests: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per key: its newest version, all columns unchanged.

    Only rows whose key is found more than once are compared and shuffled; the others stay where they are.
    Repeated keys are found by their hashes: a key that shares the hash of another is compared in vain.
    The rule is a maximum, idempotent and associative: merging an extract again, or merging the result
    with itself, changes nothing.
    """
    keyed = requests.withColumn("_hash", F.xxhash64(key))
    repeated = stored(keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"))
    if repeated.count() > BROADCAST_MAX_ROWS:
        return _newest(requests, key)
    single, several = (keyed.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return single.unionAll(_newest(several, key))


def _newest(requests: DataFrame, key: str) -> DataFrame:
    """The greatest row of each key in the version order."""
    columns = requests.columns
    order, rest = _version_order(columns)
    best = requests.groupBy(key).agg(F.max(order).alias("_v"))
    fields = {c: F.col(f"_v._{i}") for i, c in enumerate(rest)}
    fields["status"] = F.col("_v._status")
    return best.select(*[fields[c].alias(c) for c in columns])


def upsert(table: DataFrame, *extracts: DataFrame, key: str = "unique_key") -> DataFrame:
    """The request table after upserting each extract by key (the newest version wins)."""
    return newest_versions(reduce(lambda a, b: a.unionByName(b), [table, *extracts]), key)


def with_reasons(requests: DataFrame, zip_set: DataFrame) -> DataFrame:
    """Add ``reasons``: the reason codes of a row, in ``REASONS`` order (empty when it is good)."""
    zips = broadcast_if_small(zip_set.select(F.col("zip").cast("bigint").alias("_zip")))
    keyed = requests.join(zips, ct.int_value("incident_zip") == F.col("_zip"), "left")
    created, closed = ct.parse_datetime("created_date"), ct.parse_datetime("closed_date")
    lo, hi = (F.lit(v).cast("timestamp_ntz") for v in R.DATE_WINDOW)

    def coordinate_ok(c: str) -> F.Column:
        return F.coalesce(ct.bind(ct.float_value(c), lambda x: x.between(*R.LATITUDE_RANGE)
                                  | x.between(*R.LONGITUDE_RANGE)), F.lit(False))

    checks = {
        "bad_key": ~ct.all_digits("unique_key"),
        "bad_created_date": ~F.coalesce(created.between(lo, hi), F.lit(False)),
        "closed_before_created": F.coalesce(closed < created, F.lit(False)),
        "bad_zip": F.col("incident_zip").isNotNull() & F.col("_zip").isNull(),
        "bad_coordinates": (F.col("latitude").isNotNull() & ~coordinate_ok("latitude"))
        | (F.col("longitude").isNotNull() & ~coordinate_ok("longitude")),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))
    return keyed.withColumn("reasons", reasons).drop("_zip")


def stream_reasons(requests: DataFrame) -> F.Column:
    """Reasons used when ingesting a stream: only a bad key or a bad created date."""
    created = ct.parse_datetime("created_date")
    lo, hi = (F.lit(v).cast("timestamp_ntz") for v in R.DATE_WINDOW)
    checks = [("bad_key", ~ct.all_digits("unique_key")),
              ("bad_created_date", ~F.coalesce(created.between(lo, hi), F.lit(False)))]
    return F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks]))


__all__ = ["REASONS", "REQUEST_COLUMNS", "newest_versions", "upsert", "with_reasons", "stream_reasons"]
