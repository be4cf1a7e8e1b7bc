"""Toxicity by compression distance: how much shorter does text get with a dictionary of toxic text?

Two zstandard dictionaries are made from labelled documents: one of ordinary text, and one that has
word beginnings typical of toxic text in front of the same. Every word of a document is a window of its
own, said three times so that even short ones compress. An ordinary word takes as many bytes with both
dictionaries, a toxic one fewer with the second. A small logistic model, fitted on labelled documents
that the dictionaries haven't seen, calibrates how many such words at which gains make a text toxic.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

PASSAGE_BYTES = 128
ORDINARY_BYTES = 131_072
TOXIC_BYTES = 32_768
MATCH_BYTES = (4, 6)  # shortest matches looked for; short ones find more, long ones err less
GAINS = np.arange(1, 6)  # bytes saved in a window
THRESHOLD = 0.3
KEPT_WORDS = 500_000


def passages(text: str) -> list[bytes]:
    """Cut a text, in lower case, into passages of about ``PASSAGE_BYTES`` that end with a word."""
    data, out, start = text.lower().encode(), [], 0
    while start < len(data):
        end = data.find(b" ", start + PASSAGE_BYTES) + 1 or len(data)
        if end - start > 4 * PASSAGE_BYTES:  # text without spaces
            end = start + PASSAGE_BYTES
        out.append(data[start:end])
        start = end
    return out


def _compressor(content: bytes, match_bytes: int):
    params = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=16, hash_log=16, search_log=4, min_match=match_bytes, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress


class _WordGains:
    """How many bytes a word's window saves with toxic text in the dictionary, for each match length.

    Words repeat a lot, so the gains of recent ones are kept. A window that shares no string of the match
    length with the toxic text takes the same bytes with both dictionaries and isn't compressed at all.
    """

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self._tools = [
            (n, frozenset(toxic[i : i + n] for i in range(len(toxic) - n + 1)), _compressor(ordinary, n), _compressor(toxic + ordinary, n))
            for n in MATCH_BYTES
        ]
        self._known: dict[bytes, tuple[int, ...]] = {}

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            window, gains = (b" " + word) * 3 + b" ", []
            for n, strings, without, with_toxic in self._tools:
                own = {window[i : i + n] for i in range(len(word) + 1)}
                gains.append(0 if strings.isdisjoint(own) else len(without(window)) - len(with_toxic(window)))
            self._known[word] = tuple(gains)
        return np.array([self._known[w] for w in words]).reshape(-1, len(MATCH_BYTES))


_word_gains = lru_cache(maxsize=2)(_WordGains)


@dataclass(frozen=True)
class ToxicityModel:
    """The text of both dictionaries, and the weights of the figures, the last one constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0,) * (2 * len(MATCH_BYTES) * len(GAINS) + 1)

    def figures(self, text: str | None) -> np.ndarray:
        """For each match length and gain, how many words of the whole text save as much, as share and number."""
        gains = _word_gains(self.toxic, self.ordinary).of((text or "").lower().encode().split())
        reached = (gains[:, :, None] >= GAINS).sum(axis=0).ravel()
        return np.concatenate([np.minimum(10 * reached / max(1, len(gains)), 1), np.log1p(reached), [1.0]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.figures(text), self.weights), -30, 30))))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Newton steps for a logistic model with a small penalty on its weights."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def _beginnings(words: Iterable[bytes]) -> Iterator[bytes]:
    """Beginnings of 4 to 12 bytes of the words, each with the space before it."""
    return (b" " + w[:n] for w in words for n in range(4, min(len(w), 12) + 1))


def _occurrences(texts: list[str], wanted: set[bytes]) -> tuple[Counter, int]:
    """How many words of the texts have each wanted beginning, and how many words there are."""
    found, total = Counter(), 0
    for text in texts:
        words = text.lower().encode().split()
        found.update(w for w in _beginnings(words) if w in wanted)
        total += len(words)
    return found, total


def _telling_words(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Word beginnings that several toxic texts hold, and far more often per word than ordinary ones.

    Long ordinary texts hold most beginnings once by chance, so how many texts hold one says little. A
    beginning is left out where a longer one is about as frequent.
    """
    holders = Counter()
    for text in toxic:
        holders.update(set(_beginnings(set(text.lower().encode().split()))))
    least = max(3, len(toxic) // 50)
    frequent = {w for w, n in holders.items() if n >= least}
    (seen, toxic_words), (other, ordinary_words) = _occurrences(toxic, frequent), _occurrences(ordinary, frequent)
    telling = {w for w in frequent if 20 * other[w] * toxic_words < seen[w] * ordinary_words}
    inner = {w[:n] for w in telling for n in range(5, len(w)) if 5 * seen[w] >= 4 * seen[w[:n]]}
    return sorted(telling - inner)


def fit_toxicity(texts: list[tuple[str, int]]) -> ToxicityModel:
    """Fit a model on (text, label) pairs. Two thirds make the dictionaries, the rest sets the weights.

    Repeated texts count once. Without both labels among the texts, every text scores alike.
    """
    texts = sorted(dict(texts).items(), key=lambda t: _shuffled(t[0]))
    for_words = [t for n, t in enumerate(texts) if n % 3]
    toxic = [t for t, label in for_words if label]
    ordinary = [t for t, label in for_words if not label]
    telling = _telling_words(toxic, ordinary)
    told = re.compile(b"|".join(map(re.escape, telling)) or b"$^")
    common = [p for t in ordinary for p in passages(t) if not told.search(b" " + p)]
    step = max(1, len(common) * PASSAGE_BYTES // ORDINARY_BYTES)
    draft = ToxicityModel(b"".join(telling)[-TOXIC_BYTES:] + b" ", b"".join(common[::step])[-ORDINARY_BYTES:] + b" ")
    rest = texts[::3]
    if not rest:
        return draft
    weights = _fit_logistic(np.array([draft.figures(t) for t, _ in rest]), np.array([label for _, label in rest], float))
    return replace(draft, weights=tuple(weights.tolist()))


def _shuffled(text: str) -> int:
    """A repeatable shuffle of texts, whatever order they arrive in."""
    return zlib.crc32(text.encode())


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> list[tuple[str, int]]:
    """At most ``per_label`` labelled texts of each label, picked by a hash of their doc_id.

    The bound keeps what the model is fitted on, and what the driver holds, the same for any corpus.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    picked = F.broadcast(ids[0].unionByName(ids[1]))  # 2 * per_label rows
    rows = docs.where("text is not null").select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")
    return [(r["text"], r["toxic"]) for r in rows.orderBy(F.xxhash64("text")).limit(2 * per_label).collect()]


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``; the whole text counts and nothing else.

    NULL counts as the empty text, which scores low. A column of that name is replaced, others stay.
    """
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(run, schema)
