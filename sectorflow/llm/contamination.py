"""Benchmark passages in training texts, found with suffix arrays over the training shards.

Each slice of the training texts is a shard with a suffix array of its words. Every suffix of every
benchmark item is looked up in it by binary search; neighbouring hits join into the longest
verbatim matches, with their places in the document and in the item.
"""

from __future__ import annotations

import pickle
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.llm.archives import open_store
from sectorflow.llm.tables import annotate, stored
from sectorflow.llm.words import ALNUM, hash_words, text_slices, window_hashes
from sectorflow.session import work_dir

#: Words that a match must have at least; a shorter item must occur as a whole.
MATCH_WORDS = 13
#: Benchmark texts looked up at once, in bytes; a larger benchmark takes several blocks.
BLOCK_BYTES = 4 << 20

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_word", T.LongType()),
    T.StructField("doc_word", T.LongType()),
    T.StructField("n_words", T.LongType()),
])
FIELDS = T.StructType([T.StructField("n_words", T.LongType()),
                       T.StructField("matches", T.ArrayType(MATCH))])
_ARROW_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()),
                          ("doc_word", pa.int64()), ("n_words", pa.int64())])


@dataclass
class Suffixes:
    """The item suffixes that can begin a match: their first words, in rows of `MATCH_WORDS`."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    at: np.ndarray
    names: list[str]
    pairs: np.ndarray
    singles: np.ndarray


def _columns(hashes: np.ndarray, stop: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The `size` words from each place in `at`; 0 where the text has ended."""
    place = at[:, None] + np.arange(size)
    return np.where(place < stop[:, None], hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0))


def benchmark_blocks(benchmark: DataFrame, match_words: int = MATCH_WORDS,
                     block_bytes: int = BLOCK_BYTES) -> list[str]:
    """Write the benchmark's suffixes to files in the shared work folder, in blocks of about `block_bytes` of text.

    Tasks build the blocks; only their paths come back. Items without words are in none.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = work_dir(benchmark.sparkSession, "benchmark")
    store, place = open_store(folder)
    store.create_dir(place)

    def write(table: pa.Table) -> pa.Table:
        paths = []
        for part in (part for batch in table.combine_chunks().to_batches() for part in text_slices(batch, limit=1 << 62)):
            block = _suffixes(*part, match_words)
            if block is not None:
                paths.append(f"{folder}/{uuid.uuid4().hex}")
                store, place = open_store(paths[-1])
                with store.open_output_stream(place) as out:
                    out.write(pickle.dumps(block))
        return pa.table({"path": pa.array(paths, pa.string())})

    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + size // block_bytes))
    written = items.groupBy(number.alias("block")).applyInArrow(lambda _, table: write(table), "path string")
    return [r.path for r in stored(written, "blocks").collect()]


@lru_cache(maxsize=1)
def _block(path: str) -> Suffixes:
    store, place = open_store(path)
    with store.open_input_stream(place) as source:
        return pickle.loads(source.read())


def _suffixes(items: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, match_words: int) -> Suffixes | None:
    words = hash_words(data, bounds, ALNUM)
    count = np.diff(words.first)
    need = np.minimum(match_words, count)[words.doc]
    stop = words.first[1:][words.doc]
    at = np.flatnonzero(np.arange(len(words.hash)) + need <= stop)
    if not len(at):
        return None
    pairs = window_hashes(words.hash, 2)
    return Suffixes(_columns(words.hash, stop[at], at, match_words), need[at], words.doc[at],
                    at - words.first[words.doc[at]], items.column(items.schema.get_field_index("item_id")).to_pylist(),
                    np.unique(pairs[at[need[at] > 1]]), np.unique(words.hash[at[need[at] == 1]]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _bound(shard: np.ndarray, wanted: Suffixes, after: bool) -> np.ndarray:
    """Where each wanted suffix would stand in the sorted shard: before or after its equals."""
    low = np.zeros(len(wanted.words), np.int64)
    high = np.full(len(wanted.words), len(shard), np.int64)
    used = np.arange(shard.shape[1]) < wanted.length[:, None]
    rows = np.arange(len(low))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = shard[np.minimum(middle, len(shard) - 1)]
        differs = (there != wanted.words) & used
        first = differs.argmax(1)
        smaller = there[rows, first] < wanted.words[rows, first]
        right = np.where(differs.any(1), smaller, after) & open_
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def shard_matches(hashes: np.ndarray, stop: np.ndarray, wanted: Suffixes
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest matches in a shard: first word in the shard, item suffix, and length in words."""
    none = (np.empty(0, np.int64),) * 3
    begins = _among(hashes, wanted.singles)
    begins[:-1] |= _among(window_hashes(hashes, 2), wanted.pairs)
    at = np.flatnonzero(begins)  # suffixes that start otherwise match no item
    if not len(at):
        return none
    columns = _columns(hashes, stop[at], at, wanted.words.shape[1])
    order = np.lexsort(columns.T[::-1])
    shard, array = columns[order], at[order]
    low, high = _bound(shard, wanted, False), _bound(shard, wanted, True)
    count = high - low
    if not count.any():
        return none
    suffix = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
    place = array[np.repeat(low, count) + inside]
    by = np.lexsort((place, place - wanted.at[suffix], wanted.item[suffix]))
    place, suffix = place[by], suffix[by]
    joined = np.zeros(len(by), bool)  # the next suffix of the item, at the next word
    joined[1:] = (np.diff(place) == 1) & (np.diff(wanted.item[suffix]) == 0) \
        & (np.diff(wanted.at[suffix]) == 1) & (stop[place[1:]] == stop[place[:-1]])
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(by)) - 1
    return place[first], suffix[first], place[last] + wanted.length[suffix[last]] - place[first]


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                 match_words: int = MATCH_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document's verbatim matches with benchmark items.

    Returns the columns `keep` with `n_words` and `matches` (item, first word in the item and in the
    document, length). Words are runs of letters and digits in lower case. A match has at least
    `match_words` words, or is a whole shorter item. Documents or items that are null, empty or
    without words match nothing; repeated rows are reported each. The benchmark is taken in blocks
    of `block_bytes`: tasks hold one of them at a time, and the matches with it are stored before the
    next one's turn.
    """
    carried = tuple(dict.fromkeys([*keep, "text"]))
    found = docs.select(*carried).withColumn("all_matches", F.array().cast(T.ArrayType(MATCH)))
    n_words = None
    for path in benchmark_blocks(benchmark, match_words, block_bytes):
        if n_words is not None:
            found = stored(found.select(*carried, "all_matches"), "matches")

        def measure(data: np.ndarray, bounds: np.ndarray, path=path) -> list[pa.Array]:
            words, wanted = hash_words(data, bounds, ALNUM), _block(path)
            stop = words.first[1:][words.doc]
            place, suffix, length = shard_matches(words.hash, stop, wanted)
            doc = words.doc[place]
            by = np.lexsort((place, doc))
            place, suffix, length, doc = place[by], suffix[by], length[by], doc[by]
            names = np.array(wanted.names, object)
            rows = pa.StructArray.from_arrays([
                pa.array(names[wanted.item[suffix]], pa.string()), pa.array(wanted.at[suffix]),
                pa.array(place - words.first[doc]), pa.array(length)], fields=list(_ARROW_MATCH))
            ends = np.searchsorted(doc, np.arange(len(bounds))).astype(np.int32)
            return [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), rows)]

        found = annotate(found, [*carried, "all_matches"], FIELDS, measure)
        found = found.withColumn("all_matches", F.concat("all_matches", "matches"))
        n_words = F.col("n_words")
    if n_words is None:
        found = annotate(found, [*carried, "all_matches"], T.StructType([FIELDS["n_words"]]),
                         lambda data, bounds: [pa.array(np.diff(hash_words(data, bounds, ALNUM).first))])
    return found.select(*[c for c in keep if c not in ("n_words", "matches")], "n_words",
                        F.col("all_matches").alias("matches"))


def hit_words(matches: F.Column | str) -> F.Column:
    """Words of a document that lie in any of its matches, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("at"), (m["doc_word"] + m["n_words"]).alias("to"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        (s["n"] + F.greatest(m["to"] - F.greatest(m["at"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(m["to"], s["reach"]).alias("reach")), lambda s: s["n"])


def judge_contamination(found: DataFrame, share: int = 20) -> DataFrame:
    """Add `n_hit` and `contaminated`: at least one word in `share` lies in a benchmark match."""
    hit = found.withColumn("n_hit", hit_words("matches"))
    return hit.withColumn("contaminated", (F.col("n_hit") > 0)
                          & (F.col("n_hit") * share >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns kept, without those that benchmark passages contaminate."""
    held = docs.select("text", F.struct(*docs.columns).alias("row"))
    clean = judge_contamination(find_matches(held, benchmark, ("row",))).where(~F.col("contaminated"))
    return clean.select(*[F.col("row")[c].alias(c) for c in docs.columns])
