"""Least squares for any number of observations, from sums that tasks add up."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A term counts as a combination of earlier ones if less than this part of its square remains.
LEAST_REST = 1e-12


def _sums_of_products(observations: DataFrame, columns: Sequence[str], centres: np.ndarray) -> np.ndarray:
    """The sums of all products of two columns, less their centres; a column of ones comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres) + 1,) * 2)
        for batch in batches:
            own = np.stack([np.ones(batch.num_rows), *(c.to_numpy(zero_copy_only=False) for c in batch.columns)], axis=1)
            own[:, 1:] -= centres
            total += own.T @ own
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "value"])

    doubles = observations.select(*[F.col(c).cast("double") for c in columns])
    parts = doubles.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros((len(centres) + 1) ** 2)
    for r in parts.collect():  # one row per pair of columns
        found[r["place"]] = r["value"]
    return found.reshape(len(centres) + 1, -1)


def _independent(products: np.ndarray, least: np.ndarray) -> list[int]:
    """The terms that are no combination of earlier ones."""
    rest, kept = products.copy(), []
    for n in range(len(products)):
        if rest[n, n] > least[n]:
            kept.append(n)
            rest = rest - np.outer(rest[:, n], rest[n]) / rest[n, n]
    return kept


def least_squares(observations: DataFrame, terms: Sequence[str], outcome: str) -> list[tuple[str, float | None, float | None, int]]:
    """Fit ``outcome`` by an intercept and ``terms``: name, coefficient, standard error and observations of each.

    Columns are centred first, so that large values lose no digits. A combination of earlier terms is
    left out of the fit and has None for both values; standard errors are None without observations to
    spare. Rows must not hold NULL. Without rows the list is empty.
    """
    columns = [*terms, outcome]
    n, *means = observations.agg(F.count(F.lit(1)), *[F.avg(F.col(c).cast("double")) for c in columns]).first()
    if not n:
        return []
    centres = np.array(means)
    sums = _sums_of_products(observations, columns, centres)
    products, with_outcome = sums[:-1, :-1], sums[:-1, -1]
    kept = _independent(products, LEAST_REST * (np.diag(products) + n * np.append(0.0, centres[:-1]) ** 2))
    inverse = np.linalg.inv(products[np.ix_(kept, kept)])
    slopes = inverse @ with_outcome[kept]
    spare = n - len(kept)
    variance = max(0.0, sums[-1, -1] - slopes @ with_outcome[kept]) / spare if spare else math.nan
    # Back from centred columns: the intercept changes by every slope times its column's centre.
    back = np.eye(len(kept))
    back[0, 1:] = -centres[[k - 1 for k in kept[1:]]]
    values, errors = back @ slopes, np.sqrt(variance * np.diag(back @ inverse @ back.T))
    values[0] += centres[-1]
    found = {k: (float(v), float(e) if spare else None) for k, v, e in zip(kept, values, errors)}
    return [(name, *found.get(k, (None, None)), n) for k, name in enumerate(["intercept", *terms])]
