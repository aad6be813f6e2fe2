"""Secrets in texts: assigned passwords, known key forms, and strings that look random.

All of it runs as DataFrame expressions. Long strings of letters and digits go through a battery of
randomness tests for the encoding that they seem to have (hex, base 32 or base 64): whether all parts of
the alphabet, and capitals, small letters and other signs, are as common as chance has it (chi-squared),
whether high and low values alternate as often as they should (runs), and whether neighbours are unrelated
(serial correlation). Strings that fail are ordinary names. The level at which they fail is set per length
class over the whole corpus, so that at most a given share of the strings passed over is random (Benjamini
and Hochberg's procedure).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.llm.tables import stored

#: kind: pattern, and the pattern of a value in it that needs some least length
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
               r"[A-Za-z0-9+/_.=-]+", 6),
    "access": ("", r"AKIA[A-Z0-9]+", 20),
    "hex": ("", r"[0-9a-f]{24,}", 24),
}
#: Strings that are long enough to test, with a digit and a letter or with letters in either case. Only a
#: string's first character is tried.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])"
             r"|(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z]))[A-Za-z0-9+/_-]{20,}+")
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Share of random strings among those passed over, at most.
FALSE_SHARE = 0.05
#: P-values are counted in steps of this factor; smaller ones than the last step count there.
STEP, STEPS = 0.8, 100


def find_spans(text: Column, before: str, value: str, least: int) -> Column:
    """Start and end of leftmost matches that do not overlap, where `value` has `least` characters."""
    whole = f"(?s)(.*?)({before}({value}))|.+"

    def parts(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(whole), F.lit(group))

    steps = F.arrays_zip(parts(1).alias("gap"), parts(2).alias("hit"), parts(3).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, m: F.struct(
        (s["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("at"),
        F.when(F.length(m["value"]) >= least, F.array_append(s["spans"], F.struct(
            (s["at"] + F.length(m["gap"])).alias("start"),
            (s["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end"), m["value"].alias("value"))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return F.when(text.rlike(before + value), found).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance that a normal value exceeds `z`, to about 1 part in 10,000."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _both_tails(z: Column) -> Column:
    return F.least(2 * _tail(F.abs(z)), F.lit(1.0))


def randomness(value: Column) -> Column:
    """The least p-value of the battery, times its four tests: small means not random."""
    def code(cells: int) -> Column:
        def digits(alphabet: str) -> str:
            return "".join(str(i * cells // len(alphabet)) for i in range(len(alphabet)))

        plain = F.translate(value, "_-", "/+")
        return F.when(value.rlike("^[0-9a-f]+$"), F.translate(plain, HEX, digits(HEX))) \
            .when(value.rlike("^[A-Z2-7]+$"), F.translate(plain, BASE32, digits(BASE32))) \
            .otherwise(F.translate(plain, BASE64, digits(BASE64)))

    n = F.length(value).cast("double")
    four, two = code(4), code(2)
    counts = [n - F.length(F.replace(four, F.lit(str(k)), F.lit(""))) for k in range(4)]
    chi = sum(((c - n / 4) * (c - n / 4) for c in counts), F.lit(0.0)) * 4 / n
    uniform = _tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
    # Names are mostly small letters; of a random base 64 string they are 26 in 64, as are capitals.
    letters = [F.length(F.regexp_replace(value, f"[^{case}]+", "")) for case in ("A-Z", "a-z")]
    cases = [(letters[0], 26), (letters[1], 26), (n - letters[0] - letters[1], 12)]
    cased = F.exp(-sum(((c - n * k / 64) * (c - n * k / 64) / k for c, k in cases), F.lit(0.0)) * 32 / n)
    cased = F.when(value.rlike("^([0-9a-f]+|[A-Z2-7]+)$"), 1.0).otherwise(cased)
    high = n - F.length(F.replace(two, F.lit("1"), F.lit("")))
    runs = F.length(F.regexp_replace(two, "0+|1+", "x"))
    expected = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-6)))
    alternates = _both_tails((runs - expected) / spread)
    digits = F.transform(F.split(four, ""), lambda c: F.coalesce(F.try_to_number(c, F.lit("9")).cast("double"), F.lit(1.5)) - 1.5)
    together = F.aggregate(digits, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")), lambda s, x: F.struct(
        x.alias("last"), (s["sum"] + s["last"] * x).alias("sum")), lambda s: s["sum"])
    related = _both_tails(together / (1.25 * F.sqrt(n - 1)))
    return F.least(4 * F.least(uniform, cased, alternates, related), F.lit(1.0))


def length_class(length: Column) -> Column:
    """Classes of similar length: 20 to 27 characters, 28 to 39, and so on by factors of the root of 2."""
    return F.least(F.floor(F.log2(length / 20.0) * 2), F.lit(15)).cast("int")


def rejection_levels(tested: DataFrame, share: float = FALSE_SHARE) -> dict[int, float]:
    """Per length class, the p-value up to which strings count as not random.

    `tested` has `size_class` and `p`. It is the largest level with level * strings <= share * strings
    at or below it. Classes and steps are few, whatever the corpus.
    """
    step = F.least(F.floor(F.log(F.greatest("p", F.lit(1e-300))) / F.log(F.lit(STEP))), F.lit(STEPS))
    counts = tested.groupBy("size_class", step.alias("step")).agg(F.count("*").alias("n"))
    below = Window.partitionBy("size_class").orderBy(F.desc("step"))
    level = F.pow(F.lit(STEP), F.col("step"))
    counts = counts.withColumn("below", F.sum("n").over(below)).withColumn(
        "all", F.sum("n").over(Window.partitionBy("size_class")))
    found = counts.where(level * F.col("all") <= share * F.col("below")).groupBy("size_class").agg(
        F.max(level).alias("level"))
    return {r["size_class"]: r["level"] for r in found.collect()}


def _numbered(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), share: float = FALSE_SHARE) -> DataFrame:
    """The columns `keep` of every document with `secrets`: kind, start and end of each find.

    Places count characters from 0, ends are exclusive; finds stand in order of start, then of kind.
    Kinds are those of KINDS and `random`, for strings that pass the battery and touch no other find.
    Null and empty texts have no finds.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, *[find_spans(text, *rule).alias(f"found_{kind}") for kind, rule in KINDS.items()],
                       find_spans(text, "", CANDIDATE, 20).alias("strings"))
    spans = [_numbered(F.col(f"found_{kind}"), i) for i, kind in enumerate(KINDS)]
    tested = F.transform("strings", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), length_class(s["end"] - s["start"]).alias("size_class"),
        randomness(s["value"]).alias("p")))
    rows = stored(rows.select(*keep, F.concat(*spans).alias("known"), tested.alias("strings")), "secrets")
    levels = rejection_levels(rows.select(F.explode("strings").alias("s")).select("s.size_class", "s.p"), share)

    def random(s: Column) -> Column:
        most = F.lit(0.0)
        for size_class, value in levels.items():
            most = F.when(s["size_class"] == size_class, value).otherwise(most)
        return s["p"] > most

    added = F.filter("strings", random)
    added = F.filter(added, lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    names = F.array(*[F.lit(k) for k in (*KINDS, "random")])
    return rows.select(*keep, F.transform(F.array_sort(F.concat("known", _numbered(added, len(KINDS)))), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
