"""Small document tables for the text operators, with nulls, repeats and clashing extra columns."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, n_lines string, key string, ids string, "
          "_id string, text_key string, drop string, _copy string, shard string, x string, weight string")


def words(seed: int, count: int) -> str:
    """Made-up prose from a fixed vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000):04d}" for _ in range(count))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """(doc_id, text) pairs: near copies, shared lines, empty and missing texts, repeated rows and ids."""
    shared = "a line that many documents have in common"
    base = words(1, 120)
    rows = [(n, f"{words(n, 30)}\n{shared}\n{words(n + 50, 25)}") for n in range(10, 18)]
    rows += [(1, base), (2, base), (3, base.replace("w", "W", 5)), (4, base + " end"), (4, base + " end"), (5, None), (6, ""),
             (7, " \n\t\n "), (8, "one"), (8, "Zwei Wörter"), (None, base), (None, None), (9, words(3, 4000) + base),
             (20, f"  {shared.upper()}\t\n{shared}\nétait là"), (21, "x" * 500)]
    return rows


def documents(spark, rows=None):
    """The rows as a documents table whose extra columns bear names that operators use themselves."""
    rows = odd_rows() if rows is None else rows
    full = [(i, t, "en" if n % 2 else None, "web", 7, *["extra"] * 10) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)
