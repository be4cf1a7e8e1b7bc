"""Line deduplication: lines found in many documents stay only in the last one that holds them.

Two Bloom filters, for hashes seen in one document and for those seen in two, are built task by task
and merged. Only lines that the second one suspects are shuffled, to be counted exactly by their text.
The filters have a fixed size: where more lines fill them up, more lines are shuffled, and the result
stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanlens.llm.staging import free_names, staged
from urbanlens.operators.joins import salted_join

FILTER_BITS = 2**27
SEGMENT_BYTES = 2**17
MIN_CHARS = 20
MIN_DOCS = 3
NO_ID = -(2**63)  # stands for a NULL id in joins


def line_key(line: bytes) -> bytes:
    """What makes lines equal: ASCII white space stripped at both ends, ASCII letters in lower case."""
    return line.strip().lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def document_keys(text: str | None, min_chars: int = MIN_CHARS) -> set[bytes]:
    """The different keys of a text's lines that have at least ``min_chars`` code points."""
    return {k for k in map(line_key, (text or "").encode().split(b"\n")) if _long_enough(k, min_chars)}


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    """Two places in the filter for every key, one row each; the filter's size is a power of two."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)])


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _put(bitmap: np.ndarray, places: np.ndarray) -> None:
    flat = places.ravel()
    np.bitwise_or.at(bitmap, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def _merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    """Add another task's filters. A key in both once-filters has all its bits in their intersection."""
    twice |= more_twice | (once & more_once)
    once |= more_once


def repeated_filter(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """The bitmap of keys found in two documents or more; others may seem to be in it, none is missing."""
    spark = docs.sparkSession

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = [k for t in batch["text"] for k in document_keys(t.as_py(), min_chars)]
            if not keys:
                continue
            places = _places(keys, bits)
            _, first, count = np.unique(places[0] << np.uint64(32) | places[1], return_index=True, return_counts=True)
            places = places[:, first]
            _put(twice, places[:, (count > 1) | _has(once, places)])
            _put(once, places)
        pack = zstandard.ZstdCompressor(level=1).compress
        for n, start in enumerate(range(0, len(once), SEGMENT_BYTES)):
            part = slice(start, start + SEGMENT_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n]), pa.array([pack(once[part].tobytes())]), pa.array([pack(twice[part].tobytes())])],
                    ["segment", "once", "twice"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                new = [np.frombuffer(bytearray(unpack(row[c])), np.uint8) for c in ("once", "twice")]
                if row["segment"] in merged:
                    _merge(*merged[row["segment"]], *new)
                else:
                    merged[row["segment"]] = tuple(new)
        for n, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([twice.tobytes()])], ["segment", "twice"])

    parts = docs.select("text").mapInArrow(build, "segment long, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(merge, "segment long, twice binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():  # bits / 8 bytes in all
        start = row["segment"] * SEGMENT_BYTES
        bitmap[start : start + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return bitmap


def _suspects(docs: DataFrame, bitmap: np.ndarray, min_chars: int) -> DataFrame:
    """(id, key) of every line key that the filter suspects, once per document."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    bits = len(bitmap) * 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = document_keys(text.as_py(), min_chars)
                ids += [doc_id] * len(own)
                keys += own
            if keys:
                hit = np.flatnonzero(_has(shared.value, _places(keys, bits)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in hit], pa.int64()), pa.array([keys[i].decode() for i in hit], pa.string())],
                    ["id", "key"],
                )

    return docs.select("id", "text").mapInArrow(run, "id long, key string")


def _dropper(min_chars: int, names: list[str], drop_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch["text"], batch[drop_col]):
                text, drop = text.as_py(), {k.encode() for k in drop.as_py() or ()}
                own = (text or "").encode().split(b"\n")
                kept = [x for x in own if line_key(x) not in drop] if drop else own
                texts.append(text if text is None else b"\n".join(kept).decode())
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            made = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([made.get(n, batch[n] if n in batch.schema.names else None) for n in names], names)

    return run


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share, but for the last holder's.

    A key of at least ``min_chars`` code points that enough rows hold loses its lines in every row but
    those with the largest doc_id holding it. The texts' other lines stay, joined by line feeds. Adds
    ``n_lines``, the lines before dropping, and ``n_dropped``, replacing columns of these names; all
    other columns stay. A NULL or empty text is one empty line; a NULL text stays NULL. A NULL doc_id
    counts as the smallest.
    """
    docs = docs.drop("n_lines", "n_dropped")
    own_id, drop_col = free_names(docs.columns, "id", "drop")
    keyed = docs.withColumn(own_id, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    rows = keyed.select(F.col(own_id).alias("id"), "text")
    suspects = staged(_suspects(rows, repeated_filter(rows, min_chars, filter_bits), min_chars), "suspected_lines")
    repeated = (
        suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs).drop("n")
    )
    drops = (
        salted_join(suspects, repeated, ["key"]).where("id < keeper")
        .groupBy(F.col("id").alias(own_id)).agg(F.collect_set("key").alias(drop_col))
    )
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    joined = keyed.join(drops, own_id, "left").drop(own_id)
    return joined.mapInArrow(_dropper(min_chars, schema.names, drop_col), schema)
