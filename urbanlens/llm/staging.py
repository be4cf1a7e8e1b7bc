"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from urbanlens.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(taken: Iterable[str], *names: str) -> list[str]:
    """``names`` for helper columns, with underscores in front that keep them apart from those ``taken``."""
    used, free = {t.lower() for t in taken}, []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        free.append(name)
    return free
