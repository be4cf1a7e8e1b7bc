"""The ready jobs over a folder of tables against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from texts import odd_rows, words

import corpus_pipeline
from urbanlens.llm import chat, pieces, queries


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of small tables: odd documents with single ids, labels and benchmark items."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: t for i, t in odd_rows() if i is not None}
    # Invented insults among neutral words, to learn from.
    texts |= {1000 + n: words(n, 60) + (" snotwaggle muckbrain snotwaggle" if n % 4 == 0 else "") for n in range(200)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int("snotwaggle" in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", words(12, 30)), ("b", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_shards_hold_all_documents(spark, corpus):
    root, texts = corpus
    found = queries.document_shards(spark, root).toPandas()
    assert sorted(found.doc_id) == sorted(texts) and found["shard"].between(0, 39).all()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.itertuples()} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_encodings_have_the_library_s_digests(spark, corpus):
    root, texts = corpus
    library = SentencePieceProcessor(model_file=pieces.default_model())
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.piece_encoding(spark, root).collect()}
    ids = {i: library.encode(t or "") for i, t in texts.items()}
    assert found == {i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}


def test_scores_cover_all_documents(spark, corpus):
    root, texts = corpus
    for r in queries.toxicity_scores(spark, root).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.predicted == int(r.score >= 0.3) == int("snotwaggle" in (texts[r.doc_id] or ""))


def test_conversation_digests(spark):
    turns = [(1, 1, "assistant", "Yes <s>"), (1, 0, "user", "Hi?"), (2, 0, None, None)]
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: (2, sha("user\nHi?\nassistant\nYes <s>\n"), 7, sha("Yes <s>")), 2: (1, sha("\n\n"), 0, sha(""))}


def test_pipeline_stages_keep_what_they_should(spark, corpus):
    root, texts = corpus
    docs, kept = queries.table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, root).cache()
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert name == "encoding" or docs.columns == columns
    clean = {i for i, t in texts.items() if "snotwaggle" not in (t or "")}
    assert set(kept["toxicity"]) == set(kept["repeated_lines"]) == clean
    # Document 3 keeps the line that it shares with 1 and 2, which are then empty like 5 to 7.
    assert clean - set(kept["near_duplicates"]) == {2, 5, 6, 7}
    assert set(kept["near_duplicates"]) - set(kept["benchmark_passages"]) == {12}
    assert kept["encoding"] == kept["benchmark_passages"]
    assert corpus_pipeline.run(spark, root).select(F.count("ids")).first()[0] == len(kept["encoding"])
