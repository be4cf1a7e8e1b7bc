"""SentencePiece encoding that keeps, for every piece, the bytes of the original text that it stands for.

Texts are normalised first: at every place the longest prefix known to the model's compiled character
map is replaced, and each byte written remembers the byte it came from. The pieces of the normalised
text then project back to spans of the original. Words repeat a lot, so each worker keeps the pieces
of recent words instead of splitting them again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
KEPT_WORDS = 250_000
BATCH_CHARS = 2_000_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of byte strings and their replacements.

    The layout is a 4-byte length, the trie's 32-bit units and then the zero-ended replacements. A
    unit holds a label in its low byte, a leaf flag in bit 8 and an offset from bit 10 on.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._texts = compiled[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known string that begins at ``start``."""
        found, units = None, self._units
        at = self._offset(units[0])
        for n, label in enumerate(data[start:], 1):
            at ^= label
            if at >= len(units) or units[at] & 0x800000FF != label:
                break
            leaf = units[at] >> 8 & 1
            at ^= self._offset(units[at])
            if leaf:
                found = n, units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._texts[found[1] : self._texts.index(b"\0", found[1])]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


def _char_length(lead: int) -> int:
    return 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Encoder:
    """Encodes like the library does and keeps offsets; one per worker process and model."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        self._prefix, self._trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self._map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        # Without a piece that goes on after a space, and with bytes for unknown characters, words don't
        # influence each other.
        self._by_word = proto.trainer_spec.byte_fallback and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        spec.precompiled_charsmap = b""
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self._plain = SentencePieceProcessor(model_proto=proto.SerializeToString())  # takes normalised text
        self._lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self._begins = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        self._words: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte's position."""
        data = text.encode()
        out, source = (data, np.arange(len(data) + 1)) if self._map is None else self._mapped(data)
        if self._trim:
            out, source = self._trimmed(out, source)
        if self._prefix and out:
            out, source = b" " + out, np.concatenate([source[:1], source])
        widths = np.where(np.frombuffer(out, np.uint8) == 32, 3, 1)  # a space becomes a mark of three bytes
        return out.decode().replace(" ", SPACE), np.append(np.repeat(source[:-1], widths), source[-1])

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(data):
            known = self._map.longest(data, at)
            length, new = known or (n := _char_length(data[at]), data[at : at + n])
            out += new
            source += [at] * len(new)
            at += length
        return bytes(out), np.array([*source, len(data)])

    @staticmethod
    def _trimmed(data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Drop spaces at both ends, and all but the first of several."""
        space = np.frombuffer(data, np.uint8) == 32
        keep = ~space | np.append(~space[1:], False) if len(data) else space
        started = np.logical_or.accumulate(~space)
        keep &= started
        return np.frombuffer(data, np.uint8)[keep].tobytes(), np.append(source[:-1][keep], source[-1])

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of ``words``, packed as 32-bit numbers.

        Words with one space in front go through the library together, as that is much faster than one
        by one; their pieces part where one begins with a space. A space alone would merge with the next
        word's, so it goes by itself, as do all words should there not be one part for each.
        """
        usual = [w for w in words if len(w) > 1 and w[0] == SPACE and w.count(SPACE) == 1]
        ids = np.array(self._plain.encode("".join(usual)), np.int32)
        bounds = [*np.flatnonzero(self._begins[ids]).tolist(), len(ids)]
        packed = ids.tobytes()
        if len(bounds) == len(usual) + 1:
            for word, start, end in zip(usual, bounds, bounds[1:]):
                self._words[word] = packed[4 * start : 4 * end]
        for word in words:
            if word not in self._words:
                self._words[word] = np.array(self._plain.encode(word), np.int32).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end byte in ``text`` of every piece."""
        normal, source = self.normalise(text)
        words = self._chunks(normal) if self._by_word else [normal] if normal else []
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        self._learn([w for w in set(words) if w not in self._words])
        ids = np.frombuffer(b"".join([self._words[w] for w in words]), np.int32)
        ends = np.cumsum(self._lengths[ids])
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return ids, source[starts].astype(np.int32), source[ends].astype(np.int32)

    @staticmethod
    def _chunks(normal: str) -> list[str]:
        """Words with the spaces before them."""
        if SPACE * 2 not in normal and normal.startswith(SPACE):
            return [SPACE + w for w in normal[1:].split(SPACE)] if len(normal) > 1 else [normal]
        out, spaces = [], ""
        for n, word in enumerate(normal.split(SPACE)):
            spaces += SPACE if n else ""
            if word:
                out.append(spaces + word)
                spaces = ""
        return [*out, spaces] if spaces else out


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``, ``starts``, ``ends`` and ``decoded`` to every row of ``docs`` (text and any others).

    ``ids`` equal the library's, without begin or end ids. Piece i stands for the UTF-8 bytes
    ``starts[i]`` to ``ends[i]`` of the text; ``decoded`` is the library's decoding of the ids. NULL
    counts as the empty text, which has no pieces. Columns of these four names are replaced.
    The model file is read once, here, and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path or default_model()).read_bytes())
    docs = docs.drop("ids", "starts", "ends", "decoded")
    numbers = ArrayType(IntegerType(), False)
    schema = StructType([*docs.schema.fields, StructField("ids", numbers), StructField("starts", numbers),
                         StructField("ends", numbers), StructField("decoded", StringType())])

    def packed(batch: pa.RecordBatch, rows: list) -> pa.RecordBatch:
        bounds = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, np.concatenate([r[k] for r in rows])) for k in range(3)]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, *lists, pa.array([r[3] for r in rows], pa.string())], schema.names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            rows, chars, start = [], 0, 0
            for n, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                encoded = encoder.encode(text)
                rows.append((*encoded, encoder.library.decode(encoded[0].tolist())))
                chars += len(text)
                if chars > BATCH_CHARS or n + 1 == batch.num_rows:
                    yield packed(batch.slice(start, len(rows)), rows)
                    rows, chars, start = [], 0, n + 1

    return docs.mapInArrow(run, schema)
