"""Alignment of two tokenizers against a plain version that compares all neighbouring tokens."""

from __future__ import annotations

from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from texts import documents, odd_rows
from tokenizers import Tokenizer

from urbanlens.llm import alignment

TEXTS = [
    "a\n \nb  c ", "  lead", "x ▁y", "▁", "trail ", "tab\t x", "　wide 　x", "a\n b\n  c", "日本 語", "it's <|endoftext|> ok",
    "<s> </s>", "\x00 a", " ", "\n", "don 't", "x" * 3000, "a  b", "Zwei Wörter, zwei Wörter",
]


def plain_alignment(texts):
    """Groups, links and token numbers of every text from its tokens' byte ranges."""
    a_file, b_file = alignment.default_tokenizers()
    a_tool, b_tool = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tool.encode_special_tokens = True
    found = []
    for text in texts:
        encoded = a_tool.encode(f" {text}", add_special_tokens=False)
        a, b = encoded.ids, b_tool.encode(text or "")
        a_ends = np.cumsum([len(t) for t in encoded.tokens])
        b_ends = np.cumsum([1 if b_tool.is_byte(i) else len(b_tool.id_to_piece(i).replace("▁", " ").encode()) for i in b])
        if not text or "▁" in text:
            found.append(None)
            continue
        links = [(i, j) for i in range(len(a)) for j in range(len(b))
                 if max(a_ends[i - 1] if i else 0, b_ends[j - 1] if j else 0) < min(a_ends[i], b_ends[j])]
        groups, at = [], (0, 0)
        for end in sorted({*a_ends} & {*b_ends}):
            to = [int(np.searchsorted(e, end)) + 1 for e in (a_ends, b_ends)]
            groups.append("|".join(",".join(map(str, ids[s:t])) for ids, s, t in zip((a, b), at, to)))
            at = to
        found.append((";".join(groups), len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links]))
    return found


def test_alignment_matches_the_plain_version(spark):
    rows = [(i, t) for i, t in odd_rows() if len(t or "") < 5000] + [(50 + n, t) for n, t in enumerate(TEXTS)]
    plain = plain_alignment([t for _, t in rows])
    counts = Counter(pair for own in plain if own for pair in own[4])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = Counter()
    for (i, _), own in zip(rows, plain):
        groups, n_a, n_b, n_groups, links = own or ("", 0, 0, 0, [])
        scores = sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)
        expected[i, groups, n_a, n_b, n_groups, len(links), *scores] += 1
    table = documents(spark, rows)
    for pairs_per_pass in (500, alignment.PAIRS_PER_PASS):
        found = alignment.align_tokens(table, pairs_per_pass=pairs_per_pass)
        assert found.columns == [*table.columns, *alignment.COLUMNS]
        assert Counter(tuple(r) for r in found.select("doc_id", *alignment.COLUMNS).collect()) == expected
    assert alignment.align_tokens(table.limit(0)).count() == 0


def test_common_ends_are_all_found():
    rng = np.random.default_rng(2)
    for size in (1, 2, 10, 500):
        for _ in range(20):
            a, b = (np.append(np.unique(rng.integers(1, 3 * size, size)), 3 * size) for _ in range(2))
            assert a[alignment.common_ends(a, b) - 1].tolist() == np.intersect1d(a, b).tolist()
