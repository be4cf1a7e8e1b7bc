"""Align the tokens of two tokenizers over the same text, and count which ids stand for the same bytes.

Tokens of both kinds are cut into groups where a token of each ends at the same byte. Such cuts are found
by divide and conquer: a common end near the middle is looked up by bisection and both halves are cut
alone; an interval without a cut is a group. Words repeat a lot and always end in a cut, so each worker
keeps the groups of recent words. A first pass over all texts counts the linked ids, a second one
scores every text's links by these counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from urbanlens.llm.staging import staged

SPACE = "▁"
KEPT_WORDS = 1_000_000  # about 400 bytes each
PORTION_CHARS = 2_000_000  # of texts whose words are held at once
LEARNED_CHARS = 200_000  # of new words that are encoded together
PAIRS_PER_PASS = 2_000_000  # counts of linked ids that a task gets at once, 17 bytes each

# How byte-level tokenizers part a text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word starts at a single space between other characters; elsewhere white space could merge.
WORD_START = re.compile(rf"(?<=[^\s{SPACE}])(?= \S)")
STRAY_SPACE = re.compile(rf"[\s{SPACE}] | \s| \Z")


class PairCounts(NamedTuple):
    """Sorted id pairs with their number of links, and whether no other pair of the same second id has more."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray



def _byte_of_sign() -> dict[str, int]:
    """The signs by which byte-level vocabularies write bytes: themselves if visible, else those from U+0100 on."""
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much of ``a`` comes up to each value common to two rising arrays that end alike.

    All intervals of a level are cut at once: each is tried at its middle, then one by one further from
    it, by bisection in ``b``. What can't be cut is a group.
    """
    low, high, tries, ends = np.zeros(1, np.int64), np.array([len(a)]), np.zeros(1, np.int64), []
    while len(low):
        at = (low + high - 1) // 2 + np.where(tries & 1, tries + 1, -tries) // 2
        within = (at >= low) & (at < high - 1)
        value = a[np.where(within, at, low)]
        cut = within & (b[np.searchsorted(b, value)] == value)
        whole = ~cut & (tries >= high - low)
        ends.append(high[whole])
        more, middle = ~cut & ~whole, at[cut] + 1
        tries = np.concatenate([tries[more] + 1, np.zeros(2 * len(middle), np.int64)])
        low, high = np.concatenate([low[more], low[cut], middle]), np.concatenate([high[more], middle, high[cut]])
    return np.sort(np.concatenate(ends))


# A pair that no text has.
NO_COUNTS = PairCounts(np.full(1, -1), np.zeros(1, np.int64), np.zeros(1, bool))
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
COLUMNS = ("groups", *NUMBERS)


class Aligner:
    """Aligns texts by a byte-level tokenizer (a) and a SentencePiece model (b); one per task."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        library = Tokenizer.from_str(tokenizer)
        library.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        settings, proto = json.loads(tokenizer), sentencepiece_model_pb2.ModelProto.FromString(model)
        sign = _byte_of_sign()
        self._a_bytes = [bytes(map(sign.get, library.id_to_token(n))) for n in range(library.get_vocab_size())]
        self._b_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(SPACE, " ").encode() for p in proto.pieces
        ]
        before, spec = settings["pre_tokenizer"] or {}, proto.normalizer_spec
        self._by_word = (
            before.get("type") == "ByteLevel" and before["use_regex"] and not settings["normalizer"]
            and proto.trainer_spec.byte_fallback and spec.add_dummy_prefix and not spec.precompiled_charsmap
            and not spec.remove_extra_whitespaces and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        )
        self._encode_a = lambda text: library.encode(text, add_special_tokens=False).ids
        merges = [library.token_to_id("".join(m)) for m in settings["model"].get("merges", ())]
        if self._by_word and merges == sorted(merges):  # ids that follow the merges allow a faster library
            special = {t["id"] for t in settings["added_tokens"]}
            ranks = {t: n for n, t in enumerate(self._a_bytes) if n not in special}
            quick = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
            self._encode_a = quick.encode_ordinary
        self._a_lengths, self._b_lengths = (np.array([len(t) for t in own]) for own in (self._a_bytes, self._b_bytes))
        # Ids as written in a group: inside of it and last of their kind.
        self._written = [f"{n}{mark}" for size, last in ((len(self._a_bytes), "|"), (len(self._b_bytes), ";"))
                         for n in range(size) for mark in (",", last)]
        self._written_lengths = np.array([len(w) for w in self._written])
        self._known = NO_COUNTS
        self.forget()

    def is_full(self) -> bool:
        return len(self._place) > KEPT_WORDS

    def forget(self) -> None:
        self._place: dict[str, int] = {}
        self._broken: set[str] = set()
        self._groups: list[str] = []
        self._numbers = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups and links of every word
        self._links = np.zeros(0, np.int64)
        self._times = np.zeros(0, np.int64)
        self._scores = np.zeros((0, 2), np.int64)

    def use_counts(self, known: PairCounts) -> None:
        """Score links by these counts from now on."""
        self._known = known
        self._scores = self._scored(self._links, self._numbers[:, 3])

    def split(self, text: str) -> list[str]:
        """The words of ``text``, each without the space before it; the first one stands after a space added to the text."""
        if not text or not self._by_word:
            return [text] if text else []
        if not STRAY_SPACE.search(f" {text}"):
            return text.split(" ")
        return [w[1:] for w in WORD_START.split(f" {text}")]

    def learn(self, words: Iterable[str]) -> None:
        """Align the words not yet known; those with white space at an end are encoded alone."""
        together, chars = [], 0
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        for word in set(words).difference(self._place, self._broken):
            if not word or word[0].isspace() or word[-1].isspace() or SPACE in word or not self._by_word:
                self._align([word])
                continue
            together.append(word)
            chars += len(word)
            if chars > LEARNED_CHARS:
                self._align(together)
                together, chars = [], 0
        if together:
            self._align(together)
        if self._new:
            numbers, links = map(np.concatenate, zip(*self._new))
            self._scores = np.concatenate([self._scores, self._scored(links, numbers[:, 3])])
            self._numbers, self._links = np.concatenate([self._numbers, numbers]), np.concatenate([self._links, links])

    def _align(self, words: list[str]) -> None:
        text = " ".join(words)
        a, b = self._encode_a(f" {text}"), list(chain.from_iterable(self._b.encode(words, num_threads=1)))
        joined = (b"".join(map(table.__getitem__, ids)) for table, ids in ((self._a_bytes, a), (self._b_bytes, b)))
        if any(data != f" {text}".encode() for data in joined):
            if len(words) == 1:
                self._broken.add(text)
            for word in words if len(words) > 1 else ():
                self._align([word])
            return
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        a_upto = common_ends(a_ends, b_ends)
        b_upto = np.searchsorted(b_ends, a_ends[a_upto - 1]) + 1
        # Between two neighbouring ends of either kind lies one pair of tokens that share bytes.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.append(True, ends[1:] > ends[:-1])]
        pairs = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        bounds = [np.searchsorted(x, word_ends) + 1 for x in (a_ends, b_ends, a_ends[a_upto - 1], ends)]
        self._new.append((np.diff(np.stack(bounds, axis=1), axis=0, prepend=0), pairs))
        self._groups += self._write(a, b, a_upto, b_upto, bounds[0] + bounds[1])
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words))))

    def _write(self, a: np.ndarray, b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray, upto: np.ndarray) -> list[str]:
        """The groups of every word as text; ``upto`` counts the tokens of both kinds up to each word's end."""
        a_codes, b_codes = 2 * a, 2 * (b + len(self._a_bytes))
        a_codes[a_upto - 1] += 1
        b_codes[b_upto - 1] += 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(np.append(0, b_upto[:-1]), np.diff(a_upto, prepend=0))] = a_codes
        codes[np.arange(len(b)) + np.repeat(a_upto, np.diff(b_upto, prepend=0))] = b_codes
        text = "".join(map(self._written.__getitem__, codes.tolist()))
        ends = np.cumsum(self._written_lengths[codes])[upto - 1].tolist()
        return [text[start : end - 1] for start, end in zip([0, *ends], ends)]

    def _scored(self, links: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per word of ``sizes`` links: those whose pair has its second id's best count, and the sum of the counts."""
        known = self._known
        at = np.searchsorted(known.pairs[:-1], links)
        hit = known.pairs[at] == links
        ends = np.cumsum(sizes)
        sums = [np.append(0, np.cumsum(np.where(hit, x[at], 0))) for x in (known.best, known.counts)]
        return np.stack([s[ends] - s[ends - sizes] for s in sums], axis=1)

    def align(self, words: list[str]) -> tuple[str, np.ndarray]:
        """Groups and numbers of a whole text; none if its tokens don't add up to the text."""
        if self._is_broken(words):
            return "", np.zeros(len(NUMBERS), np.int64)
        places = [self._place[w] for w in words]
        numbers = np.concatenate([self._numbers[places].sum(axis=0), self._scores[places].sum(axis=0)])
        return ";".join([self._groups[n] for n in places]), numbers

    def _is_broken(self, words: list[str]) -> bool:
        return not words or bool(self._broken) and not self._broken.isdisjoint(words)

    def count_words(self, texts: Iterable[list[str]]) -> None:
        """Add up how often each word occurs in those texts whose tokens add up to them."""
        places = [self._place[w] for t in texts if not self._is_broken(t) for w in t]
        times = np.bincount(np.array(places, np.int64), minlength=len(self._place))
        times[: len(self._times)] += self._times
        self._times = times

    def take_links(self) -> pa.RecordBatch:
        """The id pairs linked in the words counted since the last call, and how often."""
        seen = len(self._times)
        times = np.repeat(self._times, self._numbers[:seen, 3])
        pairs, at = np.unique(self._links[: len(times)][times > 0], return_inverse=True)
        links = np.bincount(at, times[times > 0], len(pairs)).astype(np.int64)
        self._times = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """A worker keeps its words from task to task."""
    return Aligner(tokenizer, model)


def _portions(texts: pa.Array, aligner: Aligner) -> Iterator[list[list[str]]]:
    """The texts' words, some texts at a time."""
    words, chars = [], 0
    for text in texts:
        text = text.as_py() or ""
        words.append(aligner.split(text))
        chars += len(text)
        if chars > PORTION_CHARS:
            yield words
            words, chars = [], 0
    yield words


def count_pairs(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """``pair`` (the first id in the upper half), its links in all texts, and whether it is its second id's best."""
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        aligner.take_links()  # of a task that was given up
        for batch in batches:
            for words in _portions(batch["text"], aligner):
                if aligner.is_full():
                    yield aligner.take_links()
                    aligner.forget()
                aligner.learn(chain.from_iterable(words))
                aligner.count_words(words)
        yield aligner.take_links()

    pairs = docs.select("text").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    return pairs.select("pair", "links", (F.col("links") == F.max("links").over(second)).alias("best"))


def _fetch(pairs: DataFrame) -> PairCounts:
    found = pairs.sort("pair").toArrow()
    return PairCounts(*(found[c].to_numpy() for c in ("pair", "links", "best"))) if len(found) else NO_COUNTS


def default_tokenizers() -> tuple[str, str]:
    """The files of a byte-level tokenizer and a SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_tokens(docs: DataFrame, paths: tuple[str, str] | None = None, pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """Add the alignment of two tokenizers to every row of ``docs`` (text and any others).

    ``groups`` lists the ids of the byte-level tokenizer and, after a bar, those of the SentencePiece
    model in each group: ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups,
    ``n_links`` pairs of tokens that share bytes, ``n_best`` those whose id pair has the most links of its
    second id in all texts, and ``count_sum`` adds up the links' counts. Columns of these names are
    replaced. Both tokenizers see the text after a space. NULL and empty texts, and those that a
    tokenizer changes, have no tokens. Repeated rows all count.

    Tasks get the counts of ``pairs_per_pass`` id pairs at most; more of them take more passes.
    """
    tokenizer, model = (Path(p) for p in paths or default_tokenizers())
    parts = tokenizer.read_text(encoding="utf-8"), model.read_bytes()
    docs = docs.drop(*COLUMNS)
    pairs = staged(count_pairs(docs, *parts), "linked_ids")
    passes = max(1, -(-pairs.count() // pairs_per_pass))
    for n in range(passes):
        docs = _scored(docs, *parts, _fetch(pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == n)))
        if n + 1 < passes:
            docs = staged(docs, "aligned_texts")
    return docs


def _scored(docs: DataFrame, tokenizer: str, model: bytes, known: PairCounts) -> DataFrame:
    """Add the alignment columns by these counts, on top of those of an earlier pass."""
    context = docs.sparkSession.sparkContext
    parts, counts = context.broadcast((tokenizer, model)), context.broadcast(known)
    kept = [f for f in docs.schema.fields if f.name not in COLUMNS]
    schema = StructType([*kept, StructField("groups", StringType()), *(StructField(n, LongType()) for n in NUMBERS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*parts.value)
        aligner.use_counts(counts.value)
        for batch in batches:
            start = 0
            for words in _portions(batch["text"], aligner):
                if aligner.is_full():
                    aligner.forget()
                aligner.learn(chain.from_iterable(words))
                part = batch.slice(start, len(words))
                if words:
                    groups, numbers = zip(*map(aligner.align, words))
                    new = dict(zip(COLUMNS, [pa.array(groups), *map(pa.array, np.stack(numbers, axis=1))]))
                    for name in {"n_best", "count_sum"} & set(part.schema.names):
                        new[name] = pc.add(new[name], part[name])
                    yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in schema.names], schema.names)
                start += len(words)

    return docs.mapInArrow(run, schema)
