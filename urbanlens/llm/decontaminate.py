"""Benchmark decontamination by winnowing: find every passage that documents share with test items.

Of the word 5-grams in each window of 6, winnowing keeps the one with the smallest hash. A shared
span of 10 words therefore holds a kept 5-gram of both sides. Kept hashes are joined, and each match
is extended word by word to the span that really is shared. Items of fewer than 10 words count as a
whole and are looked up by all n-grams of their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.staging import free_names, staged

SPAN_WORDS = 10
GRAM_WORDS = 5
WINDOW_GRAMS = SPAN_WORDS - GRAM_WORDS + 1
FILTER_BITS = 2**24
NO_ID = -(2**63)  # stands for a NULL id in joins

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)

GRAM_FIELDS = "gram long, place int, words array<string>, lead int"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; runs of different sizes don't match."""
    out = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Which grams are the smallest of some window. Ties all stay, which adds matches and loses none."""
    if len(grams) <= WINDOW_GRAMS:
        return grams == grams.min() if len(grams) else np.zeros(0, bool)
    lows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW_GRAMS).min(axis=1)
    keep = np.zeros(len(grams), bool)
    for i in range(WINDOW_GRAMS):
        part = slice(i, i + len(lows))
        keep[part] |= grams[part] == lows
    return keep


def kept_grams(words: list[bytes], short_sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and word count of a text's winnowed 5-grams and of all n-grams of the short sizes."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = _grams(hashes, GRAM_WORDS)
    at = np.flatnonzero(_winnowed(grams)) if len(words) >= SPAN_WORDS else np.zeros(0, np.int64)
    found = [(grams[at], at, np.full(len(at), GRAM_WORDS))]
    for size in short_sizes:
        every = _grams(hashes, size) ^ _MIX
        found.append((every, np.arange(len(every)), np.full(len(every), size)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _with_context(words: list[bytes], at: int, size: int) -> dict:
    """A gram's words and those on either side that a span of 10 words may need."""
    room = WINDOW_GRAMS - 1
    start = max(0, at - room)
    return {"place": int(at), "words": [w.decode() for w in words[start : at + size + room]], "lead": int(at - start)}


def _signed(gram: np.uint64) -> int:
    return int(gram.astype(np.int64))


def item_grams(items: DataFrame) -> DataFrame:
    """item_id and the kept grams of each benchmark item, with their context and the span they must reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("item_id", pa.string()), ("gram", pa.int64()), ("place", pa.int32()),
                            ("words", pa.list_(pa.string())), ("lead", pa.int32()), ("span", pa.int32())])
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"]):
                words = split_words(text.as_py())
                short = [len(words)] if 0 < len(words) < SPAN_WORDS else []
                span = {"item_id": item, "span": min(len(words), SPAN_WORDS)}
                rows += [{"gram": _signed(g)} | span | _with_context(words, at, size)
                         for g, at, size in zip(*kept_grams(words, short))]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return texts.mapInArrow(run, f"item_id string, {GRAM_FIELDS}, span int")


def _gram_filter(grams: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every gram of the items, to pass over most others early."""
    bits = np.zeros(FILTER_BITS, bool)
    places = grams.select(F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("p")).distinct()
    for row in places.toLocalIterator():
        bits[row["p"]] = True
    return np.packbits(bits)


def _document_grams(docs: DataFrame, bitmap: np.ndarray, short_sizes: list[int]) -> DataFrame:
    """id, text_key, n_words and the kept grams that may be an item's, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    gram = pa.struct([("gram", pa.int64()), ("place", pa.int32()), ("words", pa.list_(pa.string())), ("lead", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value)
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                words = split_words(text.as_py())
                grams, places, sizes = kept_grams(words, short_sizes)
                hits = np.flatnonzero(known[grams & np.uint64(FILTER_BITS - 1)])
                counts.append(len(words))
                found.append([{"gram": _signed(grams[i])} | _with_context(words, places[i], sizes[i]) for i in hits])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(found, pa.list_(gram))],
                ["id", "text_key", "n_words", "grams"],
            )

    return docs.select("id", "text_key", "text").mapInArrow(
        run, f"id long, text_key long, n_words long, grams array<struct<{GRAM_FIELDS.replace(' ', ':').replace(',:', ',')}>>"
    )


def _common(a: list[str], b: list[str]) -> int:
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend every match in both directions and keep those that reach the item's span."""
    schema = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("item_id", pa.string()),
                        ("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        spans = []
        for r in batch.to_pylist():
            own, item, i, j = r["words"], r["item_words"], r["lead"], r["item_lead"]
            back, on = _common(own[:i][::-1], item[:j][::-1]), _common(own[i:], item[j:])
            if on and back + on >= r["span"]:
                start = r["place"] - back
                spans.append({k: r[k] for k in ("id", "text_key", "item_id")} | {"first": start, "last": start + back + on - 1})
        yield pa.RecordBatch.from_pylist(spans, schema)


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with ``items`` (item_id, text).

    Words are runs of ASCII letters, in lower case, digits and non-ASCII characters. A word is hit if it
    lies in 10 consecutive words of an item, or in a whole item of fewer. Returns doc_id, ``text_key``,
    ``n_words``, ``n_hit`` and ``items``, the ids found as sorted strings. NULL and empty texts have no
    words, and items without words match nothing. Repeated rows are all returned, repeated items count
    once, and a NULL item_id is the empty string. Other columns are ignored.
    """
    grams = staged(item_grams(items), "benchmark_grams")
    short = [r["span"] for r in grams.where(F.col("span") < SPAN_WORDS).select("span").distinct().collect()]  # 9 at most
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text"
    )
    found = staged(_document_grams(keyed, _gram_filter(grams), sorted(short)), "document_grams")
    matches = found.select("id", "text_key", F.explode("grams").alias("g")).select("id", "text_key", "g.*").join(
        grams.select("gram", "item_id", "span", F.col("words").alias("item_words"), F.col("lead").alias("item_lead")), "gram"
    )
    spans = matches.mapInArrow(_extended, "id long, text_key long, item_id string, first int, last int").distinct()
    hits = spans.groupBy("id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    return found.drop("grams").join(hits, ["id", "text_key"], "left").select(
        F.nullif(F.col("id"), F.lit(NO_ID)).alias("doc_id"), "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that share a passage with ``items``."""
    own_id, text_key = free_names(docs.columns, "id", "text_key")
    bad = find_benchmark_passages(docs, items).where("n_hit > 0").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias(own_id), F.col("text_key").alias(text_key)
    )
    keyed = docs.withColumns({own_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), text_key: F.xxhash64("text")})
    return keyed.join(bad, [own_id, text_key], "left_anti").drop(own_id, text_key)
