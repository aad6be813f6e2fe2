"""Quality rules whose limits follow from the corpus: quantile sketches per language and source.

All of it runs as DataFrame expressions. Measures are taken once per text and stored; every group of
language and source gets a quantile sketch per measure. Groups too small to judge alone use the merged
sketch of their language, or of all texts, and so do groups in which hardly any text differs from the
others. A text fails when it lies far outside its group's range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.tables import SPACE, WORD, stored

#: Words of a repeated passage.
WINDOW_WORDS = 8
#: Rows that a group needs for limits of its own.
GROUP_ROWS = 200
#: Values a sketch keeps per level; ranks are off by about 1 part in this.
SKETCH_SIZE = 1000
#: How far from the median a text may lie, in times the spread between the median and the outer tenth.
SPREADS = 4.0
#: Share of a group that one limit rejects, at most. Where so few texts differ from the median that even
#: this share has no spread, the wider group's texts decide.
MOST_REJECTED = 0.02
#: Where no group has such a spread, the share of the way from the median to the furthest text that is allowed.
RANGE_SHARE = 0.1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _chained(hashes: Column, step: int) -> Column:
    """Combine each value with that `step` places on; the last `step` values have no partner."""
    return _with(hashes, lambda h: F.zip_with(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))),
        F.slice(h, F.lit(step + 1), F.greatest(F.size(h) - step, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, each word counted once."""
    by_value = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    again = _with(by_value, lambda a: F.filter(a, lambda s, k: F.coalesce(
        (F.get(a, k - 1)["x"] == s["x"]), F.lit(False)) | F.coalesce(
        (F.get(a, k + 1)["x"] == s["x"]), F.lit(False))))
    places = F.sort_array(F.transform(again, lambda s: s["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (s["n"] + p + WINDOW_WORDS - F.greatest(p, s["reach"])).alias("n"),
        (p + WINDOW_WORDS).alias("reach")), lambda s: s["n"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source of every document with counts over its whole text.

    n_words; word_chars (characters in words); n_symbols (of `#*$%&|<>`); n_lines (lines with a word);
    n_dup_lines (those that equal an earlier one); n_repeat_words (words in 8-word windows that the text
    has twice or more).
    A null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "lang", "source", F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    pairs = _chained(F.transform("words", lambda w: F.xxhash64(w)), 1)
    rows = rows.select(
        "doc_id", "lang", "source", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"), "n_symbols",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _chained(_chained(pairs, 2), 4).alias("windows"))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows")))
    return rows.select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    def part(a: str, b: str) -> Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    return {"symbol_share": part("n_symbols", "word_chars"), "dup_line_share": part("n_dup_lines", "n_lines"),
            "repeat_share": part("n_repeat_words", "n_words"), "word_length": part("word_chars", "n_words")}


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Least and greatest accepted value of every measure, per lang and source.

    The result has group_lang, group_source and for each measure a struct of `least` and `most`.
    """
    shares = _shares()
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(x.cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c, x in shares.items()])
    groups = stored(groups, "sketches")
    merged = [F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(f"{c}_all") for c in shares]
    by_lang = groups.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_all"), *merged)
    everything = groups.agg(*merged).select(*[F.col(f"{c}_all").alias(f"{c}_any") for c in shares])
    joined = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(everything))
    quantiles = F.array(*[F.lit(q) for q in (MOST_REJECTED, 0.1, 0.5, 0.9, 1 - MOST_REJECTED, 0.0, 1.0)])
    limits = []
    for c in shares:
        least, most = [], []
        for sketch, enough in ((F.col(c), F.col("n") >= GROUP_ROWS), (F.col(f"{c}_all"), F.col("n_all") >= GROUP_ROWS),
                               (F.col(f"{c}_any"), F.lit(True))):
            cuts = F.kll_sketch_get_quantile_double(sketch, quantiles)
            middle = cuts[2]
            least.append(F.when(enough & (cuts[0] < middle), F.least(middle - (middle - cuts[1]) * SPREADS, cuts[0])))
            most.append(F.when(enough & (cuts[4] > middle), F.greatest(middle + (cuts[3] - middle) * SPREADS, cuts[4])))
        limits.append(F.struct(  # the last cuts are those of all texts
            F.coalesce(*least, middle - (middle - cuts[5]) * RANGE_SHARE).alias("least"),
            F.coalesce(*most, middle + (cuts[6] - middle) * RANGE_SHARE).alias("most")).alias(c))
    return joined.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *limits)


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Every document's measures with `base_failed` and `kept`.

    A text fails outright with fewer than `least_words` words, or with over `most_repeated` percent of
    them in repeated passages; other texts are kept if every measure lies within their group's limits.
    A null language or source is a group of its own. Limits come from the texts that do not fail
    outright. Repeated rows are judged each, and an empty table gives no rows.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    measured = stored(measure_texts(docs).withColumn("base_failed", failed), "measures")
    limits = adaptive_limits(measured.where("not base_failed"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                           & F.col("source").eqNullSafe(F.col("group_source")), "left")
    within = F.lit(True)
    for c, x in _shares().items():
        within &= x.between(F.col(c)["least"], F.col(c)["most"])
    return joined.select(*measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))

