"""Linking complaints to buildings beyond equal addresses: match scores, misspelled addresses and location."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.operators.joins import broadcast_if_small, salted_join
from urbanlens.operators.linkage import LINK_KEYS, UNRESOLVED, newest_building_per_address
from urbanlens.operators.nearest import nearest_buildings
from urbanlens.session import stored

# Complaint and lot are at the same place within this distance.
SAME_PLACE_FEET = 1000.0
ROUNDS = 100
LIKELY = 0.5

DIFFER, AGREE, UNKNOWN = range(3)


def _compared(agrees: Column) -> Column:
    """0 if the comparison differs, 1 if it agrees, 2 if it is unknown."""
    return F.when(agrees, AGREE).when(~agrees, DIFFER).otherwise(UNKNOWN)


def match_probabilities(patterns: np.ndarray, pairs: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How likely pairs of each pattern are true, learnt without known examples.

    ``patterns`` has one row per pattern and one column per comparison, ``pairs`` their numbers. Each
    round computes the probabilities from the shares of agreement among true and false pairs, and then
    these shares from the probabilities.
    """
    known, agree = patterns != UNKNOWN, patterns == AGREE
    true, in_true, in_false = 0.5, np.full(patterns.shape[1], 0.9), np.full(patterns.shape[1], 0.1)
    for n in range(rounds + 1):
        odds = [share * np.where(known, np.where(agree, p, 1 - p), 1.0).prod(axis=1)
                for share, p in ((true, in_true), (1 - true, in_false))]
        probability = odds[0] / (odds[0] + odds[1])
        if n < rounds:
            true = (pairs * probability).sum() / pairs.sum()
            in_true, in_false = (((w @ agree) + 1) / ((w @ known) + 2) for w in (pairs * probability, pairs * (1 - probability)))
    return probability


def score_links(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """``(id, unique_key, bbl, year_built, score)`` for every complaint and lot of equal address, in any borough.

    The score is the probability that they belong together, from whether borough, ZIP code and place
    agree, where known. Only the numbers of the 27 patterns of agreement come to the driver.
    """
    named = F.col("address") != ""
    lot = lots.where(named).select(
        "address", "bbl", "year_built", F.col("borough").alias("lot_borough"), "zip_code", F.col("x").alias("lot_x"),
        F.col("y").alias("lot_y"),
    )
    pairs = salted_join(complaints.where(named), lot, ["address"])
    apart = F.hypot(F.col("x") - F.col("lot_x"), F.col("y") - F.col("lot_y"))
    comparisons = [
        F.nullif("borough", F.lit(UNRESOLVED)) == F.col("lot_borough"),
        F.col("incident_zip") == F.col("zip_code"),
        apart <= SAME_PLACE_FEET,
    ]
    code = sum((_compared(c) * 3**n for n, c in enumerate(comparisons)), F.lit(0))
    coded = stored(pairs.select("id", "unique_key", "bbl", "year_built", code.alias("code")))
    counts = {r["code"]: r["count"] for r in coded.groupBy("code").count().collect()}
    codes = np.array(sorted(counts), np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(comparisons)) % 3
    scores = dict(zip(codes.tolist(), match_probabilities(patterns, np.array([counts[c] for c in codes.tolist()])).tolist())) if counts else {}
    score = F.element_at(F.array(*[F.lit(scores.get(c, 0.0)) for c in range(3 ** len(comparisons))]), F.col("code") + 1)
    return coded.select("id", "unique_key", "bbl", "year_built", score.alias("score"))


def _has_digit(word: Column) -> Column:
    return word.rlike("[0-9]")


def _shortens(short: Column, long: Column) -> Column:
    """``long`` begins like ``short`` and has all its letters in order, as in ST for STREET."""
    found = F.aggregate(
        F.split(short, ""), F.lit(0),
        lambda at, letter: F.when(letter == "", at).otherwise(F.nullif(F.call_function("locate", letter, long, at + 1), F.lit(0))),
    )
    return (F.left(short, F.lit(1)) == F.left(long, F.lit(1))) & found.isNotNull()


def alike(a: Column, b: Column) -> Column:
    """Whether two words of an address may be the same: equal, one short for the other, or one letter apart."""
    letters = ~_has_digit(a) & ~_has_digit(b)
    near = (F.least(F.length(a), F.length(b)) >= 5) & (F.levenshtein(a, b, 1) >= 0)
    return (a == b) | (letters & (_shortens(a, b) | _shortens(b, a) | near))


def _blocks(words: Column) -> Column:
    """Keys of which two alike addresses share one: number of words, house number, words with digits, and the second word.

    Alike second words begin with the same letter, or differ in just that one and end alike.
    """
    second = F.get(words, F.lit(1))
    fixed = F.transform(words, lambda w, n: F.when((n == 0) | _has_digit(w), w).otherwise("*"))
    start = F.concat_ws(" ", fixed)
    first_letter = F.concat(start, F.lit(" <"), F.left(second, F.lit(1)))
    ending = F.when((F.length(second) >= 5) & ~_has_digit(second), F.concat(start, F.lit(" >"), F.right(second, F.lit(3))))
    return F.array_compact(F.array(first_letter, ending))


def match_spelling(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """A lot for every complaint whose address no lot has, but one has a similar address.

    Addresses are similar if they have as many words, the same house number, and alike words in order.
    A complaint without a borough may match in any. Most equal words win, then the newest lot, then the
    smallest ``bbl``. Returns id, unique_key, address, ``matched_address``, ``bbl`` and ``year_built``.
    """
    known = lots.where(F.col("address") != "").select("address").distinct()
    unknown = complaints.where(F.col("address") != "").join(broadcast_if_small(known), "address", "left_anti")
    unknown = stored(unknown.select("id", "unique_key", *LINK_KEYS))

    def blocked(addresses: DataFrame) -> DataFrame:
        split = addresses.withColumn("words", F.split("address", r"\s+")).where(F.size("words") >= 2)
        return split.withColumn("block", F.explode(_blocks(F.col("words"))))

    asked = blocked(unknown.select(*LINK_KEYS).distinct())
    offered = blocked(newest_building_per_address(lots)).select(
        F.explode(F.array("borough", F.lit(UNRESOLVED))).alias("borough"), "block", F.col("address").alias("matched_address"),
        F.col("words").alias("lot_words"), "bbl", "year_built",
    )
    similar = asked.join(offered, ["borough", "block"]).where(F.forall(F.zip_with("words", "lot_words", alike), lambda same: same))
    equal = F.size(F.filter(F.zip_with("words", "lot_words", lambda a, b: a == b), lambda same: same))
    best = similar.groupBy(*LINK_KEYS).agg(
        F.max(F.struct(equal.alias("equal"), "year_built", (-F.col("bbl")).alias("least"), "matched_address")).alias("lot")
    ).select(*LINK_KEYS, "lot.matched_address", (-F.col("lot.least")).alias("bbl"), "lot.year_built")
    return salted_join(unknown, best, LINK_KEYS).select("id", "unique_key", "address", "matched_address", "bbl", "year_built")


def locate_unlinked(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """The nearest lot of every complaint with a known place whose address and borough no lot has.

    Returns id, unique_key, ``bbl``, ``year_built`` and ``distance_ft``.
    """
    linked = lots.select(*LINK_KEYS).distinct()
    unlinked = stored(
        complaints.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .join(broadcast_if_small(linked), LINK_KEYS, "left_anti").select("id", "unique_key", "x", "y")
    )
    return salted_join(unlinked, nearest_buildings(unlinked, lots), ["x", "y"]).drop("x", "y")


def assign_buildings(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per complaint with its most likely lot and the ``evidence`` for it.

    The best-scored lot at its address counts if it is likely (``address``), else a lot with a similar
    address (``spelling``), else the nearest (``location``); ``none`` has no lot.
    """
    likely = score_links(complaints, lots).where(F.col("score") >= LIKELY)
    by_address = likely.groupBy("id").agg(F.max(F.struct("score", "year_built", (-F.col("bbl")).alias("least"))).alias("lot"))
    found = by_address.select("id", (-F.col("lot.least")).alias("bbl"), "lot.year_built", F.lit("address").alias("evidence"))
    spelled = match_spelling(complaints, lots).select("id", "bbl", "year_built", F.lit("spelling").alias("evidence"))
    # A complaint with a lot at its own address has none with a similar one, so both have an id once.
    named = stored(complaints.select("id", "unique_key", "x", "y").join(found.unionByName(spelled), "id", "left"))
    rest = named.where("evidence is null").select("id", "unique_key", "x", "y")
    nearest = nearest_buildings(rest, lots).drop("distance_ft").withColumn("evidence", F.lit("location"))
    located = salted_join(rest, nearest, ["x", "y"], "left").withColumn("evidence", F.coalesce("evidence", F.lit("none")))
    columns = ["id", "unique_key", "bbl", "year_built", "evidence"]
    return named.where("evidence is not null").select(*columns).unionByName(located.select(*columns))
