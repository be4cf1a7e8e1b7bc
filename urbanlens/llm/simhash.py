"""Near-duplicates by SimHash: fingerprints at a small bit distance link up to components.

Candidates come from an inverted index over byte positions. A pair within ``MAX_BITS`` differing bits
differs in at most that many of the eight bytes, so it shares at least ``8 - MAX_BITS`` positional
bytes, three or more of them in one half of the fingerprint. The index therefore lists fingerprints
under every three positions of a half, whose lists stay short where those of single bytes would each
hold 1/256 of all fingerprints. Pairs found are kept if they share enough positional bytes, and then
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlens.llm.components import components
from urbanlens.llm.staging import free_names, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
NO_ID = -(2**63)  # stands for a NULL id in joins
# Any five of eight positions hold three of the same half.
POSITIONS = tuple(c for half in (range(4), range(4, 8)) for c in combinations(half, 3))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of ``text``: a bit is set if over half the shingles' hashes set it.

    ASCII letters are lower-cased and words split at ASCII white space. Repeated shingles count each
    time. A text with fewer words than a shingle is one shingle; one without words gets zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spans = range(max(1, len(words) - shingle_words + 1))
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in spans], dtype=">u8"
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``text_key`` and ``fp`` (the whole text's fingerprint as a signed long) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fp"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fp long")


def _byte(fp: Column, position: int) -> Column:
    return F.shiftright(fp, 8 * position).bitwiseAND(F.lit(255))


def _list_keys(fp: Column) -> Column:
    """The index lists of a fingerprint: the number of the position triple, then its three bytes."""
    keys = []
    for n, triple in enumerate(POSITIONS):
        key = F.lit(n).cast("long")
        for p in triple:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(fp, p))
        keys.append(key)
    return F.array(*keys)


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _linked(a: Column, b: Column, max_bits: int) -> Column:
    shared = F.lit(0)
    for p in range(8):
        shared = shared + (_byte(a, p) == _byte(b, p)).cast("int")
    return (shared >= 8 - max_bits) & (_bits_apart(a, b) <= max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between different fingerprints that connect all those within ``max_bits`` bits.

    In each list the smallest fingerprint is the hub. Members close to it link to it alone, since they
    are connected by that; only members away from the hub are compared with the others. A large group
    of near copies thus gives about one link per member and list instead of all its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds pairs of up to 3 differing bits")
    listed = prints.select("fp").distinct().select("fp", F.explode(_list_keys(F.col("fp"))).alias("list"))
    hubs = listed.groupBy("list").agg(F.min("fp").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(
        listed.join(hubs.drop("n"), "list")
        .withColumn("near", _linked(F.col("fp"), F.col("hub"), max_bits)),
        "simhash_lists",
    )
    to_hub = members.where("near and fp != hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    away = members.where("not near").select("list", F.col("fp").alias("a"))
    others = members.select("list", F.col("fp").alias("b"))
    rest = away.join(others, "list").where(
        (F.col("a") != F.col("b")) & _linked(F.col("a"), F.col("b"), max_bits)
    ).select("a", "b")
    return to_hub.unionByName(rest).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``text_key``, ``fp``, ``group``
    and ``component_id``.

    ``group`` names the connected component of fingerprints, ``component_id`` its smallest doc_id.
    Texts without words, NULL included, share the fingerprint zero. Repeated rows are all returned. A
    NULL doc_id is never a component's smallest, unless it has no other. Other columns are ignored.
    """
    prints = staged(with_fingerprints(docs, shingle_words), "simhash_fingerprints")
    roots = components(fingerprint_links(prints, max_bits))
    classes = (
        prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
        .join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left")
        .withColumn("group", F.coalesce("root", "fp"))
    )
    # Only fingerprints with links need their component's smallest id looked up.
    smallest = classes.where("root is not null").groupBy("group").agg(F.min("first_id").alias("least_id"))
    named = classes.join(smallest, "group", "left").select(
        "fp", "group", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return prints.join(named, "fp").select("doc_id", "text_key", "fp", "group", "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    own_id, text_key, copy = free_names(docs.columns, "id", "text_key", "copy")
    chosen = first.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("row")).select(
        F.coalesce("row.doc_id", F.lit(NO_ID)).alias(own_id), F.col("row.text_key").alias(text_key)
    )
    keyed = docs.withColumns({own_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), text_key: F.xxhash64("text")})
    # The same id may come with the same text again: of such rows, the first stays.
    same = Window.partitionBy(own_id, text_key).orderBy(own_id)
    return (
        keyed.join(chosen, [own_id, text_key], "left_semi")
        .withColumn(copy, F.row_number().over(same)).where(F.col(copy) == 1)
        .drop(own_id, text_key, copy)
    )
