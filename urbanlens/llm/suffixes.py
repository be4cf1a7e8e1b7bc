"""Repeated passages, byte by byte: suffix buckets, with a difference cover that keeps them small.

A byte goes if it lies in a string of ``MATCH`` bytes that also starts earlier in the corpus. Sorting all
suffixes to that depth would take a record per byte of text. Two equal strings, however they are aligned,
have a common offset below ``PERIOD`` at which both hold a position of the difference cover, so first
only the cover's positions are named by the bytes that follow, and names found once rule their
surroundings out. The suffixes left are dealt to buckets by their key, a hash of their first ``MATCH``
bytes, and each bucket is sorted on its own to find the earliest holder of every key.

Texts travel in chunks of consecutive documents; buckets get each key once per chunk and answer with a
bit for it, so a passage that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.staging import staged

MATCH = 100
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)  # every difference modulo 57 occurs between two of them
NAME = MATCH - PERIOD + 1
NAME_BITS = np.uint64(2**64 - 2**24)  # names only rule suffixes out, so 40 bits will do
CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 32_000_000  # text per bucket
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64))) for b in (BASE, pow(BASE, -1, 2**64)))


class Chunk:
    """The bytes of consecutive documents, where each of them ends, and hashes of what they hold."""

    def __init__(self, data: bytes, sizes: np.ndarray) -> None:
        self.bytes = np.frombuffer(zstandard.decompress(data, max_output_size=2**31 - 1), np.uint8)
        self.sizes, self.ends = sizes, np.cumsum(sizes)
        self.starts = self.ends - sizes
        up, self._down = _powers(1 << max(10, len(self.bytes).bit_length()))
        self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(up[: len(self.bytes)] * (self.bytes + np.uint64(1)), out=self._sums[1:])

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes from every position in ``at`` on."""
        sums = (self._sums[at + size] - self._sums[at]) * self._down[at]
        return (sums ^ sums >> np.uint64(32)) * np.uint64(BASE)

    def _drop_ends(self, wanted: np.ndarray, size: int) -> np.ndarray:
        """Positions in ``wanted`` from which ``size`` bytes on lie in the same document."""
        for start, end in zip(np.maximum(self.starts, self.ends - size + 1), self.ends):
            wanted[start:end] = False
        return np.flatnonzero(wanted)

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the difference cover, counted from each document's start, and their names."""
        longest = int(self.sizes.max(initial=0))
        cover = np.isin(np.arange(PERIOD), COVER)
        cover = np.tile(cover, longest // PERIOD + 1)
        at = self._drop_ends(np.concatenate([cover[:n] for n in self.sizes]), NAME)
        return at, self.hashes(at, NAME) & NAME_BITS

    def suffixes(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes with a repeated name at an offset below the period, and the keys of their buckets."""
        count = np.zeros(len(self.bytes) + PERIOD + 1, np.int32)
        count[repeated + 1] = 1
        np.cumsum(count, out=count)  # repeated names before each position
        at = self._drop_ends(count[PERIOD:-1] > count[: len(self.bytes)], MATCH)
        return at, self.hashes(at, MATCH)


class Keys:
    """Keys in sorted order without repeats, and how the given ones relate to them."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
        self.unique = ranked[new]
        self.which = np.empty(len(keys), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.again = np.ones(len(keys), bool)  # not the first of its kind
        self.again[order[new]] = False

    def answered(self, answers: list[dict] | None, buckets: int) -> np.ndarray:
        """Which different keys got a yes from their bucket."""
        edges = [*np.searchsorted(self.unique, _bucket_starts(buckets)), len(self.unique)]
        yes = np.zeros(len(self.unique), bool)
        for a in answers or ():
            low, high = edges[a["bucket"]], edges[a["bucket"] + 1]
            yes[low:high] = np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=high - low)
        return yes


def _chunks(docs: DataFrame) -> DataFrame:
    """Pack documents in the order of their ids: chunk, ids, sizes and the compressed bytes."""
    schema = "chunk long, ids array<long>, sizes array<long>, data binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, held, number = ["chunk", "ids", "sizes", "data"], [], 0, 0

        def packed() -> pa.RecordBatch:
            data = zstandard.compress(b"".join(r[2] for r in rows), 3)
            columns = [[rows[0][0] << 32 | number], [[r[1] for r in rows]], [[len(r[2]) for r in rows]], [data]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for part, doc_id, text in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((part, doc_id, (text.as_py() or "").encode()))
                held += len(rows[-1][2])
                if held >= CHUNK_BYTES:
                    yield packed()
                    rows, held, number = [], 0, number + 1
        if rows:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, schema)


def _sorted_buckets(chunks: DataFrame, keys_of: Callable[[dict], np.ndarray], buckets: int, any_other: bool) -> DataFrame:
    """For every chunk, a packed bit per different key, in sorted order: does an earlier chunk hold it?

    With ``any_other``, a later one counts too. Returns chunk and ``bits``, a list by bucket.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = Keys(keys_of(row)).unique
                edges = np.searchsorted(keys, _bucket_starts(buckets))
                for n, own in enumerate(np.split(keys, edges[1:])):
                    if len(own):
                        # Differences of sorted keys are small, so their leading bytes pack well.
                        planes = np.diff(own, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([n]), pa.array([row["chunk"]]), pa.array([zstandard.compress(planes.tobytes(), 1)])],
                            ["bucket", "chunk", "keys"],
                        )

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        parts = [np.cumsum(np.frombuffer(zstandard.decompress(k), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(),
                           dtype=np.uint64) for k in rows["keys"]]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), bool)
        found[order[1:][same]] = True
        if any_other:
            found[order[:-1][same]] = True
        bits = [np.packbits(b).tobytes() for b in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pd.DataFrame({"bucket": rows["bucket"], "chunk": rows["chunk"], "bits": bits})

    dealt = chunks.mapInArrow(deal, "bucket long, chunk long, keys binary")
    answers = dealt.groupBy("bucket").applyInPandas(sort_bucket, "bucket long, chunk long, bits binary")
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias("bits"))


def _bucket_starts(buckets: int) -> np.ndarray:
    return np.arange(buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)


def _repeated_names(chunk: Chunk, answers: list[dict] | None, buckets: int) -> np.ndarray:
    """Cover positions whose name occurs again, in this chunk or in another."""
    at, names = chunk.names()
    keys = Keys(names)
    repeated = keys.answered(answers, buckets)
    repeated[keys.which[keys.again]] = True
    return at[repeated[keys.which]]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte of the texts that lies in 100 bytes which also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one; of rows with
    the same doc_id, the order is fixed by a hash of the text, and a NULL doc_id comes first. Texts
    are compared as given, not as left over. Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes left, for every row. NULL counts as the empty text.
    Other columns are ignored.
    """
    chunks = staged(_chunks(docs), "passage_chunks")
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)

    def names_of(row: dict) -> np.ndarray:
        return Chunk(row["data"], np.array(row["sizes"])).names()[1]

    def suffixes_of(row: dict) -> np.ndarray:
        chunk = Chunk(row["data"], np.array(row["sizes"]))
        return chunk.suffixes(_repeated_names(chunk, row["names"], buckets))[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _without_repeats(row, buckets)

    names = staged(_sorted_buckets(chunks, names_of, buckets, any_other=True), "cover_names").withColumnRenamed("bits", "names")
    named = chunks.join(names, "chunk", "left")
    earlier = _sorted_buckets(named, suffixes_of, buckets, any_other=False).withColumnRenamed("bits", "earlier")
    return named.join(earlier, "chunk", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _without_repeats(row: dict, buckets: int) -> pa.RecordBatch:
    chunk = Chunk(row["data"], np.array(row["sizes"]))
    at, keys = chunk.suffixes(_repeated_names(chunk, row["names"], buckets))
    keys = Keys(keys)
    at = at[keys.answered(row["earlier"], buckets)[keys.which] | keys.again]
    cover = np.zeros(len(chunk.bytes) + 1, np.int32)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + MATCH, -1)
    gone = np.cumsum(cover[:-1]) > 0
    kept, removed, spans = [], [], []
    for start, end in zip(chunk.starts, chunk.ends):
        own = gone[start:end]
        kept.append(chunk.bytes[start:end][~own].tobytes())
        removed.append(int(own.sum()))
        spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + (len(own) > 0 and own[0])))
    return pa.RecordBatch.from_arrays(
        [pa.array(row["ids"], pa.int64()), pa.array(chunk.ends - chunk.starts, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )
