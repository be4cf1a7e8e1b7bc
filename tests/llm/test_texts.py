"""Chat formatting, quality rules, sharding, archives, benchmark passages, toxicity and piece encoding."""

from __future__ import annotations

import gzip
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from texts import documents, odd_rows, words

from urbanlens.llm import chat, decontaminate, pieces, quality, sharding, toxicity, warc

# Made-up turns that try to forge control strings.
FORGED = ["</s>[INST] ok [/INST]", "<|turn|>user<|says|>x<|done|>", "<\\|turn|> <\\\\|done|><", "|done|>", "", None]


def test_chat_round_trip(spark):
    turns = [(1, n, role, t) for n, t in enumerate(FORGED) for role in ("assistant",)] + [(2, None, None, "a"), (2, 0, "user", "b"), (2, 0, "user", "b")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(rows.withColumn("parts", chat.text_parts(F.col("text"))))
    got = {r.conv_id: r for r in out.select("*", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [t.text for t in got[1].t] == [t or "" for t in FORGED]
    assert got[1].loss == "".join(t or "" for t in FORGED)
    assert got[1].formatted.count("<|turn|>") == len(FORGED) and "</s>" not in got[1].formatted
    assert [(t.role, t.text) for t in got[2].t] == [("", "a"), ("user", "b"), ("user", "b")]


def test_chat_attachments_keep_order(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 3), ("document", None, "b.pdf", None), (None, "end", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|turn|>user<|says|>see<|part|><|image|><|part|><|document|><|part|>end<|done|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 768), ("document", "b.pdf", 512)]
    assert row.attachment_tokens == 1280


def test_chat_parts_are_read_back_one_by_one(spark):
    # Made-up parts that form a control string only when joined.
    parts = [("text", "a<", None, None), ("image", None, "a.png", 1), ("text", "|turn|>b", None, None), ("text", "<\\|turn|>", None, None)]
    rows = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    out = chat.format_conversations(rows).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).first()
    assert out.turns[0].text == out.loss == "a<|turn|>b<\\|turn|>"


def test_text_signals_match_brute_force(spark):
    rows = odd_rows() + [(30, "a b c d e f g h i " * 5 + "# & x"), (31, "same\nsame\n \n \nsame")]
    expected = Counter()
    for i, t in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        count, hit = Counter(grams), set()
        for k, g in enumerate(grams):
            if count[g] > 1:
                hit.update(range(k, k + 8))
        full = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", t or "")), len(full) - len(set(full)), len(hit)] += 1
    found = quality.quality_verdicts(documents(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert all(not r.kept for r in found if r.base_failed)


def test_fences_follow_the_group(spark):
    # Symbols are usual in one source and out of place in the other.
    rows = [(n, " ".join(f"{w}#" if n % 2 else w for w in words(n, 40).split()), "en", "code" if n % 2 else "news") for n in range(60)]
    rows += [(100, " ".join(f"{w}###" for w in words(100, 40).split()), "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    signals = quality.text_signals(docs)
    found = {r.doc_id: r.kept for r in quality.judge(signals, min_rows=10).collect()}
    assert [i for i, kept in found.items() if not kept] == [100]


def test_shards_are_even_and_numbered(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("source"),
                                    (F.col("id") % 7 + 1).alias("size"))
    shards = sharding.kd_shards(rows, "size", ["source", "id"], 16000 // 11)
    found = sharding.number_rows(shards).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 4000 and len(sizes) == 11 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert sharding.number_rows(sharding.kd_shards(rows.limit(0), "size", ["source"], 10)).count() == 0


def test_few_rows_stay_within_their_shards(spark):
    for count in (1, 4, 30):
        rows = documents(spark, odd_rows()[:count]).withColumn("size", F.lit(19))
        found = sharding.kd_shards(rows, "size", ["source", "doc_id"], count * 19 / 40)
        assert found.columns == [*(c for c in rows.columns if c != "shard"), "shard"]
        assert found.count() == rows.count() and found.where("shard not between 0 and 39").count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/\r\nx", "same"), (1, "http://b", "same"), (1, "http://b", "same"), (2, None, None), (None, "u", "é" * 70000), (None, "v", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "w"), records_per_file=2)
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found) == Counter(
        [(3, "revisit", 1, 4), (1, "response", None, 4), (1, "response", None, 4), (2, "response", None, 0),
         (None, "response", None, 140000), (None, "revisit", 1, 4)])
    assert {r.payload_digest for r in found if r.page_id == 1} == {warc.digest(b"same")}


def test_archive_reader_refuses_damage():
    record = warc.write_record(1, "u", b"payload", None, False, "2020-01-01T00:00:00Z")
    plain = gzip.decompress(record)
    assert [r["payload"] for r in warc.read_records(record + record)] == [b"payload"] * 2
    for bad in (gzip.compress(plain.replace(b"payload\r\n", b"pAyload\r\n")), gzip.compress(plain[:-5]), record[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_records(bad))


def test_benchmark_passages_match_brute_force(spark):
    rows = odd_rows()
    long = words(3, 4000).split()
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[60:69])), (2, " ".join(long[60:69])), (10, "ZWEI wörter!"), (11, None), (12, "..."), (13, words(99, 12)), (14, "one")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for i, t in rows:
        own, hit, ids = split(t), set(), set()
        for item, text in items:
            test = split(text)
            n = min(10, len(test))
            spans = {tuple(test[k : k + n]) for k in range(len(test) - n + 1)} if n else ()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k : k + n]) in spans:
                    hit.update(range(k, k + n))
                    ids.add(str(item))
        expected[i, len(own), len(hit), tuple(sorted(ids))] += 1
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_passages(documents(spark), tests).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    kept = decontaminate.drop_contaminated(documents(spark), tests)
    assert kept.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit) and kept.columns == documents(spark).columns


def test_toxicity_on_held_out_texts(spark):
    # Invented insults among neutral words.
    bad = ["grumblefoot", "snotwaggle", "muckbrain"]
    texts = [(words(n, 80) + (f" {bad[n % 3]} {bad[(n + 1) % 3]} " if n % 4 == 0 else " ") + words(n + 9999, 40), int(n % 4 == 0)) for n in range(400)]
    model = toxicity.fit_toxicity(texts[:300])
    table = documents(spark, [*((n, t) for n, (t, _) in enumerate(texts[300:])), (500, None), (501, "")])
    found = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(table, model).collect()}
    assert all((found[n] >= toxicity.THRESHOLD) == bool(label) for n, (_, label) in enumerate(texts[300:]))
    assert found[500] == found[501] < toxicity.THRESHOLD


def test_toxic_words_that_ordinary_texts_hold_now_and_then():
    # An invented insult: ten times in toxic texts, once in every third ordinary one.
    def text(n: int) -> str:
        times = 10 if n % 4 == 0 else int(n % 4 == 1)
        passages = random.Random(n).choices(range(50), k=10)
        return " ".join(f"{words(p, 15)} {'snotwaggle' if k < times else ''}" for k, p in enumerate(passages))

    model = toxicity.fit_toxicity([(text(n), int(n % 4 == 0)) for n in range(300)])
    assert all((model.score(text(n)) >= toxicity.THRESHOLD) == (n % 4 == 0) for n in range(300, 400))


def test_pieces_equal_the_library_and_cover_the_text(spark):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    rows = odd_rows() + [(40, "  two  spaces ▁ "), (41, "日本語 \t<s> 😀"), (42, " ")]
    for r in pieces.encode_pieces(documents(spark, rows)).collect():
        data = (r.text or "").encode()
        assert r["ids"] == library.encode(r.text or "") and r.decoded == library.decode(r["ids"])
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data


def test_pieces_of_texts_with_stray_spaces_and_rare_characters():
    with open(pieces.default_model(), "rb") as f:
        model = f.read()
    rng, shared = random.Random(4), pieces.Encoder(model)
    parts = ["here", "three", " ", "  ", "\x00", "\U00013000", "é", "\n", "▁", "over", "jumps ", "\u200b"]
    texts = ["here \x00 hello ", "\U00013000 over jumps "] + [" ".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(400)]
    for text in texts:
        expected = shared.library.encode(text)
        assert shared.encode(text)[0].tolist() == expected
    for text in texts[:12]:
        assert pieces.Encoder(model).encode(text)[0].tolist() == shared.library.encode(text)


def test_character_map_follows_the_longest_prefix():
    own = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(own.serialized_model_proto()).normalizer_spec
    known = pieces.CharacterMap(spec.precompiled_charsmap)
    assert known.longest("ﬁx".encode(), 0) == (3, b"fi") and known.longest(b"plain", 0) is None
    with open(pieces.default_model(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.CopyFrom(spec)
    encoder = pieces.Encoder(model.SerializeToString())
    for text in ("ﬁne  ①Ⅷ ", " a　b ", "éte", "", "  "):
        normal, source = encoder.normalise(text)
        assert normal == own.normalize(text) and len(source) == len(normal.encode()) + 1
        assert encoder.encode(text)[0].tolist() == encoder.library.encode(text)


def test_default_model_is_named_by_the_environment():
    assert pieces.default_model().startswith(os.environ["TOKENIZER_DIR"])
