"""Nearest buildings, match scores and misspelled addresses against plain versions on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from urbanlens.operators import matching
from urbanlens.operators.nearest import nearest_buildings

LOTS = "bbl long, address string, year_built int, zip_code string, borough string, x double, y double"
COMPLAINTS = "id long, unique_key string, borough string, address string, incident_zip string, x double, y double"


def _lots(spark, rows):
    return spark.createDataFrame(rows, LOTS)


def _complaints(spark, rows):
    return spark.createDataFrame([(n, str(n), *r) for n, r in enumerate(rows)], COMPLAINTS)


@pytest.mark.parametrize("count", [0, 1, 700])
def test_nearest_buildings_match_brute_force(spark, count):
    rng = random.Random(count)
    # Whole feet on a small square give many ties; some places hold several lots, some lots lie far off.
    lots = [(n, "A", rng.randrange(1900, 1905), None, None, float(rng.randrange(60)), float(rng.randrange(60))) for n in range(count)]
    lots += [(10_000 + n, "A", 1950, None, None, 1e6 * n, -5e5) for n in range(1, 5 if count > 1 else 1)] + [(1, "A", 1, None, None, None, 1.0)]
    points = [(float(rng.randrange(-5, 70)), float(rng.randrange(-5, 70))) for _ in range(300)]
    points += [(1e7, 3.0), (-4e6, 2e6), (2.5e6, -5e5), (0.5, 0.5), (0.5, 0.5), (None, 1.0)]
    table = spark.createDataFrame(points, "x double, y double")
    found = {(r.x, r.y): (r.bbl, r.year_built, r.distance_ft) for r in nearest_buildings(table, _lots(spark, lots)).collect()}
    placed = [r for r in lots if r[5] is not None]
    expected = {}
    for x, y in {p for p in points if p[0] is not None} if placed else ():
        best = min(placed, key=lambda r: ((r[5] - x) ** 2 + (r[6] - y) ** 2, -r[2], r[0]))
        expected[x, y] = best[0], best[2], math.sqrt((best[5] - x) ** 2 + (best[6] - y) ** 2)
    assert found == expected


def _shortens(short, long):
    letters = iter(long)
    return short[:1] == long[:1] and all(c in letters for c in short)


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    return any(a[:n] + b[n : n + 1] + a[n + (len(a) == len(b)) :] == b for n in range(len(b)))


def _alike(a, b):
    if a == b:
        return True
    if any(c.isdigit() for c in a + b):
        return False
    return _shortens(a, b) or _shortens(b, a) or min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) < 2 and _one_apart(a, b)


def _altered(rng, address):
    """The address with one of its words shortened or one letter changed, left out or put in."""
    words = address.split(" ")
    at = rng.randrange(1, len(words))
    word, n = words[at], rng.randrange(len(words[at]))
    words[at] = rng.choice([word[:2], word[0], word[:n] + "Q" + word[n:], word[:n] + word[n + 1 :], word[:n] + "Q" + word[n + 1 :]])
    return " ".join(w for w in words if w)


def test_misspelled_addresses_match_brute_force(spark):
    rng = random.Random(7)
    names = ["EAST 14 STREET", "E 14 STREET", "MAIN STREET", "MARINE STREET", "BROADWAY", "OCEAN PARKWAY", "OCEAN PARK", "5A ROAD", "(OLD) ROAD"]
    boroughs = ["BRONX", "QUEENS"]
    addresses = sorted({f"{rng.randrange(1, 6)} {rng.choice(names)}" for _ in range(60)})
    lots = [(n, a, 1900 + n % 3, None, rng.choice(boroughs), None, None) for n, a in enumerate(addresses * 2)]
    asked = [(rng.choice([*boroughs, "None"]), _altered(rng, rng.choice(addresses)), None, None, None) for _ in range(300)]
    asked += [("BRONX", a, None, None, None) for a in ("5 E 14 ST", "5", "", None, "5  BROADWAY", "X MAIN STREET", addresses[0])]
    newest = {}
    for bbl, address, year, _, borough, _, _ in lots:
        newest[borough, address] = max(newest.get((borough, address), (0, 0)), (year, -bbl))
    expected = {}
    for n, (borough, address, *_) in enumerate(asked):
        own, ways = (address or "").split(), []
        for (lot_borough, lot_address), (year, least) in newest.items():
            other = lot_address.split()
            if borough in (lot_borough, "None") and len(own) == len(other) > 1 and own[0] == other[0] and all(map(_alike, own, other)):
                ways.append((sum(a == b for a, b in zip(own, other)), year, least, lot_address))
        if ways and address not in addresses:
            expected[n] = (address, max(ways)[3], -max(ways)[2], max(ways)[1])
    found = matching.match_spelling(_complaints(spark, asked), _lots(spark, lots)).collect()
    assert len(found) == len(expected) > 150
    assert {r.id: (r.address, r.matched_address, r.bbl, r.year_built) for r in found} == expected


def test_scores_come_close_to_those_from_the_true_rates():
    rng, size = np.random.default_rng(5), 20_000
    share, in_true, in_false = 0.3, np.array([0.95, 0.9, 0.8]), np.array([0.2, 0.05, 0.1])
    true = rng.random(size) < share
    agree = (rng.random((size, 3)) < np.where(true[:, None], in_true, in_false)).astype(int)
    agree[rng.random((size, 3)) < 0.1] = matching.UNKNOWN
    patterns, at, pairs = np.unique(agree, axis=0, return_inverse=True, return_counts=True)

    def odds(rates, share):
        return share * np.where(patterns == matching.UNKNOWN, 1, np.where(patterns == matching.AGREE, rates, 1 - rates)).prod(axis=1)

    ideal = odds(in_true, share) / (odds(in_true, share) + odds(in_false, 1 - share))
    learnt = matching.match_probabilities(patterns, pairs)
    assert (pairs * np.abs(learnt - ideal)).sum() / size < 0.02
    right = [((p >= matching.LIKELY)[at.ravel()] == true).mean() for p in (learnt, ideal)]
    assert right[0] > right[1] - 0.005 and right[1] > 0.95


def test_assignment_uses_the_first_evidence(spark):
    lots = _lots(spark, [
        (1, "5 MAIN STREET", 1950, "10001", "BRONX", 0.0, 0.0), (2, "5 MAIN STREET", 1960, "10009", "QUEENS", 90_000.0, 0.0),
        (3, "7 OAK AVENUE", 1930, None, "BRONX", 50.0, 50.0), (4, None, 1990, None, "BRONX", 500.0, 500.0),
        *((n, f"{n} ELM", 1900, "10001", "BRONX", 9.0, 9.0) for n in range(10, 40)),
    ])
    complaints = _complaints(spark, [
        ("BRONX", "5 MAIN STREET", "10001", 3.0, 4.0), ("None", "7 OAK AVE", None, None, None), ("BRONX", "9 NOWHERE", None, 499.0, 500.0),
        ("BRONX", None, None, None, 1.0), *(("BRONX", f"{n} ELM", "10001", 9.0, 9.0) for n in range(10, 40)),
    ])
    found = {r.id: (r.bbl, r.year_built, r.evidence) for r in matching.assign_buildings(complaints, lots).collect()}
    assert len(found) == complaints.count()
    assert [found[n] for n in range(4)] == [(1, 1950, "address"), (3, 1930, "spelling"), (4, 1990, "location"), (None, None, "none")]
    scores = {(r.id, r.bbl): r.score for r in matching.score_links(complaints, lots).collect()}
    assert scores[0, 1] > 0.9 > 0.1 > scores[0, 2] and len(scores) == 32
