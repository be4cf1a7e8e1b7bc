"""Exact deduplication of documents whose texts are equal but for white space.

Each task counts its texts' 64-bit fingerprints in a counting quotient filter: the high bits name a
slot run, so only the low bytes, the remainders, are stored, sorted within each run. Filters of different
tasks merge without loss, remainder by remainder, adding up the counts. Only texts whose fingerprint
was counted more than once are then shuffled, to be compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlens.llm.staging import staged
from urbanlens.operators.joins import salted_join

WHITE_SPACE = b" \t\n\v\f\r"
SEGMENT_PRINTS = 4_000_000  # fingerprints merged in one piece
NO_ID = -(2**63)  # stands for a NULL id among negated ones
FILTER_BITS = 2**27  # of the map of repeated fingerprints that every task gets


def stripped(text: str | None) -> bytes:
    """What makes texts equal: their UTF-8 bytes without ASCII white space."""
    return (text or "").encode().translate(None, WHITE_SPACE)


@dataclass
class QuotientFilter:
    """Counted fingerprints: one bit per quotient in use and per end of its run, low bytes, and counts over one."""

    low_bytes: int
    first: int  # the smallest quotient
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counts: bytes

    @classmethod
    def of(cls, prints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """The filter of sorted, different fingerprints, with at most about 16 quotients for each of them."""
        spread = int(prints[-1] - prints[0]) // len(prints)
        low = max(1, min(7, (spread.bit_length() + 3) // 8))
        quotients = (prints >> np.uint64(8 * low)).astype(np.int64)
        occupied = np.zeros(int(quotients[-1] - quotients[0]) + 1, bool)
        occupied[quotients - quotients[0]] = True
        ends = np.append(quotients[1:] != quotients[:-1], True)
        remainders = prints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low]
        more = counts > 1
        return cls(low, int(quotients[0]), *(np.packbits(b).tobytes() for b in (occupied, ends)), remainders.tobytes(),
                   np.packbits(more).tobytes(), counts[more].astype("<i8").tobytes())

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints in order, and their counts."""
        remainders = np.frombuffer(self.remainders, np.uint8).reshape(-1, self.low_bytes)
        n = len(remainders)
        low = np.zeros((n, 8), np.uint8)
        low[:, : self.low_bytes] = remainders
        ends = np.unpackbits(np.frombuffer(self.run_ends, np.uint8), count=n).astype(np.int64)
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(self.occupied, np.uint8))) + self.first
        run = quotients[np.cumsum(ends) - ends].astype(np.uint64)
        counts = np.ones(n, np.int64)
        counts[np.unpackbits(np.frombuffer(self.repeated, np.uint8), count=n).astype(bool)] = np.frombuffer(self.counts, "<i8")
        return (run << np.uint64(8 * self.low_bytes)) | low.view("<u8").ravel(), counts


def merged(filters: Iterable[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all ``filters`` in order, with their counts added up."""
    prints, counts = (np.concatenate(x) for x in zip(*(f.items() for f in filters)))
    order = np.argsort(prints, kind="stable")  # merges what is sorted already
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[starts], np.add.reduceat(counts, starts)


FILTER_TYPE = "low_bytes int, first long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"


def count_prints(prints: DataFrame, segment_bits: int) -> DataFrame:
    """``fp`` and ``copies`` of every fingerprint that ``prints`` (fp) holds more than once.

    Fingerprints are merged in segments of equal first bits.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.unique(b["fp"].to_numpy().view(np.uint64), return_counts=True) for b in batches if b.num_rows]
        if not found:
            return
        own, counts = merged([QuotientFilter.of(*f) for f in found])
        segments = (own >> np.uint64(63 - segment_bits)) >> np.uint64(1)
        starts = np.flatnonzero(np.append(True, segments[1:] != segments[:-1]))
        for start, end in zip(starts, [*starts[1:], len(own)]):
            row = {"segment": int(segments[start])} | vars(QuotientFilter.of(own[start:end], counts[start:end]))
            yield pa.RecordBatch.from_pylist([row], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, list[QuotientFilter]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                filters.setdefault(row.pop("segment"), []).append(QuotientFilter(**row))
        for own in filters.values():
            found, counts = merged(own)
            more = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[more].view(np.int64)), pa.array(counts[more])], ["fp", "copies"])

    schema = pa.schema([("segment", pa.int64()), ("low_bytes", pa.int32()), ("first", pa.int64()), *(
        (name, pa.binary()) for name in ("occupied", "run_ends", "remainders", "repeated", "counts"))])
    parts = prints.select("fp").mapInArrow(build, f"segment long, {FILTER_TYPE}")
    return parts.repartition(1 << segment_bits, "segment").mapInArrow(merge, "fp long, copies long")


def _fingerprint(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key)


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, ``chars`` of the text, ``fp`` and ``text_sha256`` of what makes it equal to others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            keys = [stripped(t) for t in texts]
            prints = np.fromiter(map(_fingerprint, keys), np.uint64, len(keys)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(prints),
                 pa.array((hashlib.sha256(k).hexdigest() for k in keys), pa.string())],
                ["doc_id", "chars", "fp", "text_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, chars long, fp long, text_sha256 string")


def _print_map(repeated: DataFrame, bits: int) -> np.ndarray:
    """A map of ``bits`` bits, one for every value of a fingerprint's first ones: which of them are repeated."""
    place = F.shiftrightunsigned("fp", 64 - bits.bit_length() + 1)
    words = repeated.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("word")
    ).toArrow()  # 16 bytes for 64 bits at most
    found = np.zeros(bits // 64, np.int64)
    found[words["at"].to_numpy()] = words["word"].to_numpy()
    return found.view(np.uint64)


def _suspects(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id, ``chars`` and stripped ``key`` of the texts whose fingerprint the map holds."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    shift = 64 - (len(known) * 64).bit_length() + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                key = stripped(text)
                place = _fingerprint(key) >> shift
                if int(shared.value[place >> 6]) >> (place & 63) & 1:
                    found.append((doc_id.as_py(), len(text), key))
            ids, chars, keys = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(chars, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "chars", "key"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, chars long, key binary")


def find_copies(docs: DataFrame, segment_prints: int = SEGMENT_PRINTS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the group of equal texts that it belongs to.

    Texts are equal if they differ in ASCII white space only; NULL counts as the empty text. The longest
    original stays, of equally long ones that with the smallest doc_id, a NULL one last; of rows that
    repeat this id and text one stays. Returns doc_id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. Other columns are ignored.

    The map of repeated fingerprints has a fixed size: beyond some hundred million groups it fills up
    and more texts are shuffled, with the same result.
    """
    same_id = Window.partitionBy("text_sha256", "doc_id").orderBy(F.desc("chars"))
    rows = staged(_described(docs).withColumn("first", F.row_number().over(same_id) == 1), "text_fingerprints")
    segment_bits = max(3, (rows.count() // segment_prints).bit_length())
    repeated = staged(count_prints(rows, segment_bits), "repeated_fingerprints")
    # Equal keys meet here as whole texts; each task first counts its own, so a frequent text stays one row per task.
    texts = _suspects(docs, _print_map(repeated, filter_bits)).groupBy("key", "chars").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")
    )
    least = F.when(F.col("best.least") != NO_ID, -F.col("best.least"))
    groups = staged(
        texts.groupBy(F.sha2("key", 256).alias("text_sha256")).agg(
            F.sum("n").alias("group_size"),
            F.max(F.struct("chars", F.coalesce(-F.col("doc_id"), F.lit(NO_ID)).alias("least"))).alias("best"),
        ).where("group_size > 1").select("text_sha256", "group_size", least.alias("keep_id")),
        "copy_groups",
    )
    grouped = salted_join(rows, groups, ["text_sha256"], "left")
    alone = F.col("group_size").isNull()
    return grouped.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id")))).alias("kept"), "text_sha256",
    )
