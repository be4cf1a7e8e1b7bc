"""Deduplication by fingerprints, lines and passages against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from texts import documents, odd_rows

from urbanlens.llm import components, copies, lines, simhash, suffixes


def _groups(size, linked):
    parent = list(range(size))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(size):
        for j in range(i):
            if linked(i, j):
                parent[root(i)] = root(j)
    return [root(i) for i in range(size)]


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") == simhash.fingerprint("one\ttwo") != 0


def test_near_duplicate_groups_match_brute_force(spark):
    rows = odd_rows()
    prints = [simhash.fingerprint(t) for _, t in rows]
    roots = _groups(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    least = {r: min((i for (i, _), own in zip(rows, roots) if own == r and i is not None), default=None) for r in roots}
    expected = Counter((i, p, least[r]) for (i, _), p, r in zip(rows, prints, roots))
    found = simhash.near_duplicate_groups(documents(spark)).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in found) == expected
    kept = simhash.keep_one_per_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert kept.count() == len(set(roots))


def test_links_join_dense_groups_without_all_pairs(spark):
    rng = random.Random(5)
    center = rng.getrandbits(63)
    near = {center ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(60)}
    far = {rng.getrandbits(63) for _ in range(60)}
    prints = sorted(near | far)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    roots = {r.node: r.root for r in components.components(links).collect()}
    expected = _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    least = {r: min(p for p, own in zip(prints, expected) if own == r) for r in expected}
    assert [roots.get(p, p) for p in prints] == [least[r] for r in expected]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.components(chain).collect()}
    assert found == {n: 0 for n in range(41)} | {100: 100, 101: 100}


def test_repeated_lines_match_brute_force(spark):
    rows = odd_rows()
    order = lambda i: float("-inf") if i is None else i
    holders = defaultdict(list)
    for i, t in rows:
        for key in {x.strip(" \t\n\r\x0b\x0c").lower() for x in (t or "").split("\n")}:
            if len(key) >= 20:
                holders[key].append(order(i))
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    expected = Counter()
    for i, t in rows:
        own = (t or "").split("\n")
        kept = [x for x in own if last.get(x.strip(" \t\n\r\x0b\x0c").lower(), order(i)) == order(i)]
        expected[i, None if t is None else "\n".join(kept), len(own), len(own) - len(kept)] += 1
    # A tiny filter suspects nearly every line, which must not change the result.
    for bits in (2**10, 2**20):
        found = lines.drop_repeated_lines(documents(spark), filter_bits=bits)
        assert set(documents(spark).columns) <= set(found.columns)
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected


def test_copies_match_brute_force(spark):
    rows = [*odd_rows(), (30, " o n e "), (31, "one"), (None, "one  "), (None, "one  ")]
    groups = defaultdict(list)
    for i, t in rows:
        groups["".join((t or "").split())].append((i, t))
    expected, kept = Counter(), Counter()
    for key, own in groups.items():
        keep_id, text = min(own, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0]))
        kept[keep_id, hashlib.sha256(key.encode()).hexdigest()] += 1
        for i, _ in own:
            expected[i, keep_id, len(own), hashlib.sha256(key.encode()).hexdigest()] += 1
    # With a tiny map every text is compared; with small segments the filters have many parts.
    for options in ({}, {"segment_prints": 2, "filter_bits": 64}):
        found = copies.find_copies(documents(spark, rows), **options).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert Counter((r.doc_id, r.text_sha256) for r in found if r.kept) == kept


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    for high in (40, 2**20, 2**63, 2**64 - 1):
        prints = [rng.integers(0, high, size, dtype=np.uint64) for size in (1, 7, 3000)]
        made = [copies.QuotientFilter.of(*np.unique(np.append(p, p[:2]), return_counts=True)) for p in prints]
        expected = Counter(int(x) for p in prints for x in [*p, *p[:2]])
        found, counts = copies.merged(made)
        assert dict(zip(found.tolist(), counts.tolist())) == expected and found.tolist() == sorted(expected)


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    rows = sorted({i: t for i, t in odd_rows() if i is not None}.items())
    seen, expected = set(), {}
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), bytes(b for b, g in zip(data, gone) if not g)
    for size in (1000, suffixes.CHUNK_BYTES):
        monkeypatch.setattr(suffixes, "CHUNK_BYTES", size)
        found = suffixes.drop_repeated_passages(documents(spark, rows)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_cover_reaches_every_alignment():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.keep_one_per_group(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert suffixes.drop_repeated_passages(none).count() == 0
    assert copies.find_copies(none).count() == 0
