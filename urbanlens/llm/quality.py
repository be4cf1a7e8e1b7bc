"""Quality rules with thresholds that follow the data: quantile sketches per language and source.

Fixed cutoffs suit one language or site and misjudge the next. Here every signal is sketched per
(language, source); sketches merge, so small groups borrow those of their language or of all rows.
A document fails a rule when it lies far outside its own group's spread. The whole step is made of
column expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
GROUP_PARTS = 16
WINDOW_STEPS = (1, 2, 4)  # hashes of 1, 2 and 4 words pair up to those of 8


@dataclass(frozen=True)
class Rule:
    """An upper fence for ``signal``: median + ``spreads`` * (upper quartile - lower quartile).

    ``least`` is the smallest distance between median and fence, so that a group of near-identical
    documents, whose spread is close to zero, doesn't reject ordinary variation.
    """

    signal: str
    least: float
    spreads: float = 4.0


RULES = (
    Rule("symbols_per_word", least=0.3),
    Rule("upper_share", least=0.2),
    Rule("word_length", least=3.0),
    Rule("dup_line_share", least=0.3),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _joined(hashes: Column, apart: int) -> Column:
    """Combine every hash with the one ``apart`` places on, which doubles the words that each covers."""
    left = F.slice(hashes, 1, F.greatest(F.size(hashes) - apart, F.lit(0)))
    return F.zip_with(left, F.slice(hashes, apart + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes`` has one per window, in order.

    Sorting (hash, position) puts equal windows side by side. The positions found, in order again,
    each add the words that the previous one doesn't cover.
    """
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    paired = F.transform(
        F.array(ranked),
        lambda s: F.transform(
            F.filter(
                F.arrays_zip(
                    s.alias("own"),
                    F.concat(F.array(F.lit(None).cast("bigint")), F.transform(s, lambda x: x["h"])).alias("before"),
                    F.slice(F.transform(s, lambda x: x["h"]), 2, F.size(s)).alias("after"),
                ),
                lambda z: F.coalesce(z["own"]["h"] == z["before"], F.lit(False))
                | F.coalesce(z["own"]["h"] == z["after"], F.lit(False)),
            ),
            lambda z: z["own"]["i"],
        ),
    )[0]
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.sort_array(paired), start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")),
        lambda a: a["n"],
    )


def text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the signals of every whole text to ``docs``; NULL counts as the empty text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words inside an 8-word window found twice or more) are
    counts; ``symbols_per_word``, ``upper_share``, ``word_length`` and ``dup_line_share`` are ratios,
    0 for texts without words.
    """
    words, lines, hashes = F.col("_words"), F.col("_lines"), F.col("_hashes")
    whole = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    split = whole.withColumns({
        "_words": _words(F.col("_text")),
        "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    counted = split.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "_upper": F.length("_text") - F.length(F.regexp_replace("_text", "[A-Z]+", "")),
        "_n_lines": F.size(lines),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_hashes": F.transform(words, lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines", "_text")
    for apart in WINDOW_STEPS:
        counted = counted.withColumn("_hashes", _joined(hashes, apart))
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return counted.withColumn(
        "n_repeat_words",
        F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _repeated(hashes)).otherwise(F.lit(0)).cast("long"),
    ).withColumns({
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "upper_share": ratio("_upper", "word_chars"),
        "word_length": ratio("word_chars", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "_n_lines"),
    }).drop("_hashes", "_upper", "_n_lines")


def adaptive_fences(signals: DataFrame, rules: tuple[Rule, ...] = RULES, min_rows: int = 200) -> DataFrame:
    """One row per (lang, source) with the fence of every rule.

    Groups of fewer than ``min_rows`` documents use the merged sketches of their language, and small
    languages those of all documents. Texts without words are not sketched.
    """
    names = [r.signal for r in rules]
    # Narrow rows travel once, to one of a few places per group, so that the number of sketches depends
    # on the groups alone and not on the tasks, and no group has to fit in one place.
    spread = signals.where("n_words > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_PARTS)))
    partly = spread.repartition("lang", "source", "part").groupBy("lang", "source", "part").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in names]
    )
    own = staged(partly.groupBy("lang", "source").agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in names]
    ), "quality_sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in names]]
    by_lang = own.groupBy("lang").agg(*merged).select("lang", F.struct("n", *names).alias("of_lang"))
    by_all = own.groupBy(F.lit(0).alias("one")).agg(*merged).select("one", F.struct("n", *names).alias("of_all"))
    known = (
        own.select("lang", "source", F.lit(0).alias("one"), F.struct("n", *names).alias("own"))
        .join(by_lang, "lang").join(by_all, "one")
    )
    chosen = known.select("lang", "source", F.when(F.col("own.n") >= min_rows, F.col("own"))
                          .when(F.col("of_lang.n") >= min_rows, F.col("of_lang")).otherwise(F.col("of_all")).alias("s"))
    quartiles = chosen.select("lang", "source", *[
        F.kll_sketch_get_quantile_double(F.col(f"s.{s}"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(s)
        for s in names
    ])
    return quartiles.select("lang", "source", *[
        (F.col(r.signal)[1] + F.greatest(F.lit(r.least), r.spreads * (F.col(r.signal)[2] - F.col(r.signal)[0])))
        .alias(f"max_{r.signal}")
        for r in rules
    ])


def judge(signals: DataFrame, rules: tuple[Rule, ...] = RULES, min_rows: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of ``text_signals`` that also carry lang and source.

    The base rule rejects texts of under 20 words and texts of which over 30% of the words repeat in
    8-word windows. The rest is kept unless a signal exceeds its group's fence. NULL languages and
    sources count as empty strings. ``signals`` is read twice, so pass a stored table.
    """
    keyed = signals.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source")})
    fences = adaptive_fences(keyed, rules, min_rows)
    over = F.lit(False)
    for r in rules:
        over = over | F.coalesce(F.col(r.signal) > F.col(f"max_{r.signal}"), F.lit(False))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        keyed.join(fences, ["lang", "source"], "left")
        .withColumn("base_failed", base)
        .withColumn("kept", ~base & ~over)
        .drop(*[f"max_{r.signal}" for r in rules])
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Signals and verdict per document of ``docs`` (doc_id, text, lang, source); other columns are ignored."""
    signals = staged(text_signals(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality_signals")
    return judge(signals).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
