"""How the sources of a language differ in their words: distances between sources, and telling terms.

A term's share of a source depends only on its count there, so a term's divergence depends on two counts:
that in the source and that in its language. Terms fall into few such cells. Each cell is evaluated once,
cells are ranked by how many terms they and those before them hold, and only cells that reach the wanted
ranks are expanded to terms. All shares are whole billionths, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.llm.tables import stored
from sectorflow.llm.words import ALPHA, hash_words, mix, text_slices

GROUP = ["lang", "source"]
#: Added to each count, so that no share is 0.
EXTRA = 5
UNITS = 1_000_000_000
#: Terms of a language that one task compares over all sources.
BLOCK_TERMS = 50_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term its occurrences `n` and the documents `docs` that have it.

    Counts are added up per slice of texts before anything is sent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                groups = part.select(GROUP).to_pylist()
                numbers = {tuple(g.values()): 0 for g in groups}
                numbers = {g: i for i, g in enumerate(numbers)}
                group = np.array([numbers[tuple(g.values())] for g in groups], np.uint64)
                words = hash_words(data, bounds, ALPHA)
                key = mix(words.hash + group[words.doc])
                order = np.lexsort((words.doc, key))
                key, doc = key[order], words.doc[order]
                new = np.append(True, key[1:] != key[:-1])[:len(key)]
                first = np.flatnonzero(new)
                in_doc = new | np.append(True, doc[1:] != doc[:-1])[:len(key)]
                texts = np.add.reduceat(in_doc, first, dtype=np.int64) if len(first) else first
                row = pa.array(doc[first])
                yield pa.RecordBatch.from_arrays([
                    *[part.column(c).take(row) for c in GROUP], words.strings(order[first]),
                    pa.array(np.diff(np.append(first, len(key)))), pa.array(texts)], [*GROUP, "term", "n", "docs"])

    rows = docs.select(*GROUP, "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return rows.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """A term's share in billionths, exact for counts of any size; `kinds` is the number of terms."""
    return F.expr(f"1 + (cast({n} + {EXTRA} as decimal(20, 0)) * {UNITS}) div "
                  f"cast({total} + {EXTRA} * kinds as decimal(20, 0))")


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    return ranked.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")


def telling_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The `most` terms of each source whose share exceeds that of its language by most."""
    counts = kept.select("lang", F.col("term").alias("item"), "lang_n", F.inline("sources"))
    cell = [*GROUP, "n", "lang_n"]
    cells = counts.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, GROUP).withColumn(
        "value", _share("n", "total") - _share("lang_n", "lang_total")).where("value > 0")
    # cells with one value stand or fall together; each holds a term at least
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms")).withColumn(
        "nth", F.row_number().over(order)).where(F.col("nth") <= most)
    values = values.withColumn("before", F.sum("terms").over(order) - F.col("terms")).where(F.col("before") < most)
    chosen = cells.join(values.select(*GROUP, "value"), [*GROUP, "value"]).select(*cell, "value")
    return _ranked(counts.join(chosen, cell), "term", most)


def source_distances(kept: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """For each two sources of a language, the sum of the differences between their terms' shares."""
    def compare(terms: pa.Table, own: pa.Table) -> pa.Table:
        sources, total = own.column("source").to_pylist(), own.column("total").to_pylist()
        kinds = own.column("kinds").to_pylist()
        size = len(sources)
        sums = np.zeros((size, size), np.int64)

        def share(source: int, n: np.ndarray) -> np.ndarray:
            values, which = np.unique(n, return_inverse=True)  # few; Python's whole numbers do not overflow
            whole = total[source] + EXTRA * kinds[source]
            return np.array([1 + UNITS * (int(v) + EXTRA) // whole for v in values], np.int64)[which]

        step = max(1, (1 << 20) // max(size, 1))
        for at in range(0, len(terms), step):
            lists = terms.column("sources").slice(at, step).combine_chunks()
            term = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            source, n = lists.flatten().flatten()
            source = np.asarray(pc.index_in(source, pa.array(sources, pa.string())))
            table = np.empty((size, len(lists)), np.int64)
            for s in range(size):
                table[s] = share(s, np.zeros(1, np.int64))
                table[s, term[source == s]] = share(s, np.asarray(n)[source == s])
            for s in range(size):
                sums[s] += np.abs(table - table[s]).sum(1)
        a, b = np.nonzero(~np.eye(size, dtype=bool))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.repeat(own.column("lang")[0], len(a)) if size else pa.array([], pa.string()),
                         "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})

    terms = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "sources")
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    every = groups.select(*GROUP, "total", "kinds", F.explode(numbers).alias("block"))
    found = terms.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return _ranked(found.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")), "pair")


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that tell a source from its language.

    Terms are runs of letters; those in at least `least_docs` documents of a language count there. A term's
    share of a source or language is (its occurrences + 5) of all, in billionths. Returns lang, source,
    part, item, value and rank. In part `pair`, item is another source of the language and value the sum of
    the differences between their shares; in part `term`, it is one of the `most_terms` terms that the
    source has more of than its language, and value the difference. Equal values are ranked by item. A null
    text, lang or source is empty; a source without terms is compared too. Repeated rows count each.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = stored(by_term.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    totals = kept.select("lang", F.inline("sources")).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "kinds", "lang_total"]), "source-totals")
    blocks = 1 + kept.count() // BLOCK_TERMS
    return source_distances(kept, groups, blocks).union(telling_terms(kept, groups, most_terms))
