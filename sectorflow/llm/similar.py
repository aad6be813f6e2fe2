"""Documents whose sets of word shingles overlap, joined with signature trees.

1. Every shingle is counted over the corpus. One that a single document has cannot be shared, so a
   document with too many of those has no partner and drops out. The rest keep their shared shingles.
2. The remaining distinct sets fall into clusters: two sets that reach the wanted similarity have one
   of their rarest shingles in common, so only sets of one cluster need comparing.
3. In a cluster, a signature tree holds in each node the OR of its sets' bitmaps and the range of
   their sizes. Two trees are walked together; a pair of nodes is left out when even the largest
   possible overlap of their sets is too small. Pairs of leaves are compared exactly.

Shingles travel as packed arrays per slice of texts, not as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sectorflow.llm.components import connected_components
from sectorflow.llm.tables import WORD, running_totals, stored
from sectorflow.llm.words import SLICE_TEXTS, Words, hash_words, mix, text_slices, window_hashes

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
SIMILARITY = 80
#: Shingles of the sets that one task compares with as many others.
BLOCK_SHINGLES = 1 << 20


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes per text, as two arrays: text and hash, sorted by both.

    A text with fewer words than `size` has its whole sequence as one shingle.
    """
    count = np.diff(words.first)
    at = np.flatnonzero(np.arange(len(words.hash)) + size <= words.first[1:][words.doc])
    docs, hashes = [words.doc[at]], [window_hashes(words.hash, size)[at]]
    for k in range(1, size):
        short = np.flatnonzero(count == k)
        if len(short):
            docs.append(short)
            hashes.append(mix(window_hashes(words.hash, k)[words.first[short]] + np.uint64(k)))
    bits = np.uint64(SLICE_TEXTS.bit_length() - 1)  # the same for all slices, as hashes lose them
    keys = (np.concatenate(docs).astype(np.uint64) << (np.uint64(64) - bits)) \
        | (np.concatenate(hashes) >> bits)
    keys = np.sort(keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), mix(keys << bits)


def _packed(docs: DataFrame, buckets: int, size: int) -> DataFrame:
    """Per slice of texts: one row with its documents, and one per bucket with its shingles."""
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("slice", T.LongType()), T.StructField("bucket", T.LongType()),
        T.StructField("texts", T.BinaryType()), T.StructField("shingles", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("set_keys", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                n = len(part)
                text, hashes = distinct_shingles(hash_words(data, bounds), size)
                sizes = np.bincount(text, minlength=n)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
                ends = np.append(0, np.cumsum(sizes))
                keys = mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
                bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32),
                                   kind="stable")
                text, low = text[order].astype(np.uint16), hashes[order].astype(np.uint32)
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                used = np.flatnonzero(np.diff(ends))
                one = [[x] + [None] * len(used) for x in (
                    part.column(part.schema.get_field_index("doc_id")).to_pylist(), sizes, keys)]
                yield pa.RecordBatch.from_pydict({
                    "slice": [slice_no] * (len(used) + 1),
                    "bucket": [-1 - slice_no, *used],
                    "texts": [None, *[text[ends[b]:ends[b + 1]].tobytes() for b in used]],
                    "shingles": [None, *[low[ends[b]:ends[b + 1]].tobytes() for b in used]],
                    "doc_ids": one[0], "sizes": one[1], "set_keys": one[2],
                }, schema=arrow)
                slice_no += 1

    arrow = to_arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket's shingles, those that two documents have, with their rarity in the top bits."""
    bucket = table.column("bucket")[0].as_py()
    if bucket < 0:
        return table
    held = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("shingles")]
    low = np.concatenate(held)
    text = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table.column("texts")])
    ordered = np.sort(low)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    count = np.diff(np.append(first, len(ordered)))
    known, count = ordered[first][count > 1], count[count > 1]
    if len(known):
        at = np.minimum(np.searchsorted(known, low), len(known) - 1)
        keep = known[at] == low
        rarity = np.minimum(np.log2(count) * 4, 255).astype(np.uint64)[at]
    else:
        keep, rarity = np.zeros(len(low), bool), np.zeros(len(low), np.uint64)
    full = (rarity << np.uint64(56)) | (np.uint64(bucket & 0xFFFFFF) << np.uint64(32)) | low
    ends = np.append(0, np.cumsum([len(x) for x in held]))
    columns = {"slice": table.column("slice"), "bucket": table.column("bucket")}
    columns["texts"] = pa.array([text[a:b][keep[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    columns["shingles"] = pa.array([full[a:b][keep[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.table(columns | {n: table.column(n) for n in ("doc_ids", "sizes", "set_keys")},
                    schema=table.schema)


def document_sets(docs: DataFrame, buckets: int, size: int, similarity: int) -> DataFrame:
    """Each document's doc_id, n_shingles and set_key, and `shared`: its shingles that others have.

    `shared` is null where it holds less than the share that a partner would need.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.LongType()), T.StructField("shared", T.BinaryType())])

    def gather(table: pa.Table) -> pa.Table:
        own = next(i for i, b in enumerate(table.column("bucket").to_pylist()) if b < 0)
        sizes = np.array(table.column("sizes")[own].as_py(), np.int64)
        rest = [i for i in range(len(table)) if i != own]
        text = np.concatenate([np.empty(0, np.uint16)] + [
            np.frombuffer(table.column("texts")[i].as_py(), np.uint16) for i in rest])
        full = np.concatenate([np.empty(0, np.uint64)] + [
            np.frombuffer(table.column("shingles")[i].as_py(), np.uint64) for i in rest])
        count = np.bincount(text, minlength=len(sizes))
        able = (count * 100 >= sizes * similarity) & (sizes > 0)
        keep = able[text]
        text, full = text[keep], full[keep]
        order = np.lexsort((full, text))
        full, ends = full[order], np.append(0, np.cumsum(np.where(able, count, 0)))
        shared = [full[ends[i]:ends[i + 1]].tobytes() if able[i] else None for i in range(len(sizes))]
        return pa.table([table.column("doc_ids")[own].values, pa.array(sizes),
                         table.column("set_keys")[own].values, pa.array(shared, pa.binary())],
                        names=schema.names)

    packed = _packed(docs, buckets, size)
    shared = packed.groupBy("bucket").applyInArrow(_shared, packed.schema)
    return shared.groupBy("slice").applyInArrow(gather, schema)


class SignatureTree:
    """A binary tree over sets: bitmaps combined by OR, size ranges, and shingles lost to a bit."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, width: int):
        n = len(sets)
        leaves = 1 << (n - 1).bit_length()
        bits = np.zeros((2 * leaves, width // 8), np.uint8)
        for i, held in enumerate(sets):
            at = (mix(held) % np.uint64(width)).astype(np.int64)
            np.bitwise_or.at(bits[leaves + i], at >> 3, (1 << (at & 7)).astype(np.uint8))
        self.leaves, self.bits = leaves, bits.view(np.uint64)
        self.least = np.full(2 * leaves, 1 << 62, np.int64)
        self.most = np.zeros(2 * leaves, np.int64)
        self.lost = np.zeros(2 * leaves, np.int64)
        self.least[leaves:leaves + n] = self.most[leaves:leaves + n] = sizes
        self.lost[leaves:leaves + n] = [len(x) for x in sets]
        self.lost[leaves:leaves + n] -= np.bitwise_count(self.bits[leaves:leaves + n]).sum(1).astype(np.int64)
        for k in range(leaves - 1, 0, -1):
            self.bits[k] = self.bits[2 * k] | self.bits[2 * k + 1]
            self.least[k] = min(self.least[2 * k], self.least[2 * k + 1])
            self.most[k] = max(self.most[2 * k], self.most[2 * k + 1])
            self.lost[k] = max(self.lost[2 * k], self.lost[2 * k + 1])

    def possible(self, a: np.ndarray, other: SignatureTree, b: np.ndarray, similarity: int) -> np.ndarray:
        """Whether some set below node `a` can be similar enough to one below node `b`."""
        small, large = np.maximum(self.least[a], other.least[b]), np.minimum(self.most[a], other.most[b])
        fits = (100 * other.most[b] >= similarity * self.least[a]) \
            & (100 * self.most[a] >= similarity * other.least[b]) & (small < 1 << 62) & (large > 0)
        out = np.zeros(len(a), bool)
        for part in np.array_split(np.flatnonzero(fits), 1 + fits.sum() * self.bits.shape[1] // (1 << 20)):
            common = np.bitwise_count(self.bits[a[part]] & other.bits[b[part]]).sum(1).astype(np.int64)
            overlap = common + np.minimum(self.lost[a[part]], other.lost[b[part]])
            least = self.least[a[part]] + other.least[b[part]]
            out[part] = (100 + similarity) * overlap >= similarity * least
        return out


def _similar(a: np.ndarray, b: np.ndarray, sizes: int, similarity: int) -> bool:
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= similarity * (sizes - common)


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, similarity: int, split: int = 0
               ) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs of similar sets would, found by walking two trees.

    With `split`, only sets before that place are compared with those from there on. Sets that are
    already connected are not compared again, so a group of near copies costs about one comparison
    a set, not one a pair.
    """
    links: list[tuple[int, int]] = []
    root = np.arange(len(sets))

    def compare(i: int, j: int) -> None:
        nonlocal root
        if root[i] != root[j] and _similar(sets[i], sets[j], int(sizes[i] + sizes[j]), similarity):
            links.append((i, j))
            root = np.where(root == root[i], root[j], root)

    if len(sets) == 2:
        compare(0, 1)
        return links
    width = 1 << max(9, min(17, int(4 * np.median([len(x) for x in sets])).bit_length()))
    left = SignatureTree(sets[:split] if split else sets, sizes[:split] if split else sizes, width)
    right = SignatureTree(sets[split:], sizes[split:], width) if split else left
    # a few sets are first compared with all: in a group of near copies that connects most of them
    others = np.arange(len(sets) - split)
    for hub in np.linspace(0, (split or len(sets)) - 1, 8).astype(int):
        apart = others[root[others + split] != root[hub]]
        near = left.possible(np.full(len(apart), hub + left.leaves), right, apart + right.leaves, similarity)
        for j in apart[near]:
            compare(int(hub), int(j + split))
    a, b = np.array([1]), np.array([1])
    while len(a):
        keep = left.possible(a, right, b, similarity)
        if not split:
            keep &= a <= b
        a, b = a[keep], b[keep]
        at_leaf, b_leaf = a >= left.leaves, b >= right.leaves
        done = at_leaf & b_leaf
        for i, j in zip(a[done] - left.leaves, b[done] - right.leaves + split):
            if i != j:
                compare(int(i), int(j))
        a, b, at_leaf, b_leaf = a[~done], b[~done], at_leaf[~done], b_leaf[~done]
        a = np.where(at_leaf, a, 2 * a)
        b = np.where(b_leaf, b, 2 * b)
        both, only_a, only_b = ~at_leaf & ~b_leaf, ~at_leaf & b_leaf, at_leaf & ~b_leaf
        a, b = (np.concatenate([a[both], a[both] + 1, a[both], a[both] + 1, a[only_a], a[only_a] + 1,
                                a[only_b], a[only_b]]),
                np.concatenate([b[both], b[both], b[both] + 1, b[both] + 1, b[only_a], b[only_a],
                                b[only_b], b[only_b] + 1]))
    return links


def similar_sets(sets: DataFrame, similarity: int = SIMILARITY, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links between sets (set_key, n_shingles, shared) that connect all that are similar.

    Returns `a` and `b`, set keys.
    """
    least = F.ceil(F.col("n_shingles") * similarity / 100)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def rarest(shared: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(x, np.int64)[:max(0, len(x) // 8 - int(m) + 1)]
                          for x, m in zip(shared, least)])

    prefix = sets.select("set_key", F.explode(rarest("shared", least)).alias("shingle"))
    groups = prefix.groupBy("shingle").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    cluster = connected_components(prefix.join(groups, "shingle").select(F.col("set_key").alias("a"), "b"))
    weight = (F.octet_length("shared") / 8).cast("long").alias("weight")
    placed = sets.select("set_key", "n_shingles", weight).join(
        cluster.withColumnRenamed("node", "set_key"), "set_key")
    placed = running_totals(placed, ["component"], ("n_shingles", "set_key"), {"reach": "weight"})
    placed = stored(placed.select("set_key", "component", "n_shingles",
                                  F.floor((F.col("reach") - 1) / block).alias("block")), "blocks")
    blocks = placed.groupBy("component", "block").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    later = blocks.select("component", F.col("block").alias("with"), F.col("least").alias("least_with"))
    pairs = blocks.join(later, "component").where(
        (F.col("with") >= F.col("block")) & (F.col("most") * 100 >= F.col("least_with") * similarity))
    sides = pairs.select("component", "block", "with", F.explode(F.array_distinct(
        F.array("block", "with"))).alias("side"))
    members = placed.select("set_key", "component", F.col("block").alias("side")).join(
        sides, ["component", "side"]).join(sets, "set_key")
    schema = "a long, b long"

    def join(table: pa.Table) -> pa.Table:
        rows = table.select(["side", "n_shingles", "set_key"]).to_pandas()
        order = np.lexsort((rows.set_key, rows.n_shingles, rows.side))
        rows, shared = rows.iloc[order], table.column("shared")
        held = [np.frombuffer(shared[int(i)].as_py(), np.uint64) for i in order]
        side, keys = rows.side.to_numpy(), rows.set_key.to_numpy()
        split = int((side == side[0]).sum()) % len(side)
        links = tree_links(held, rows.n_shingles.to_numpy(), similarity, split)
        return pa.table({"a": keys[[i for i, _ in links]].astype(np.int64),
                         "b": keys[[j for _, j in links]].astype(np.int64)})

    return members.select("component", "block", "with", "side", "set_key", "n_shingles", "shared") \
        .groupBy("component", "block", "with").applyInArrow(join, schema)


def similar_documents(docs: DataFrame, buckets: int | None = None, size: int = SHINGLE_WORDS,
                      similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that links of at least `similarity` hundredths of Jaccard overlap connect.

    Returns doc_id, n_shingles (distinct shingles of `size` words, in lower case) and component_id,
    the smallest doc_id that links reach from the document. Null and empty texts have no shingle and
    no link, and are their own component; so are documents without partners. Equal sets are one set
    until the end, so exact copies cost nothing more. Repeated rows are reported each. `buckets` is
    the number of parts in which shingles are counted; the session's shuffle partitions by default.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(document_sets(docs, buckets, size, similarity), "sets")
    sets = found.where("shared is not null").select("set_key", "n_shingles", "shared").dropDuplicates(["set_key"])
    cluster = connected_components(similar_sets(stored(sets, "distinct-sets"), similarity))
    narrow = found.select("doc_id", "n_shingles", "set_key")
    labelled = narrow.join(cluster.withColumnRenamed("node", "set_key"), "set_key", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_key"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of their group of similar documents.

    Of rows that repeat that doc_id one stays. Rows without words are no one's copy and all stay, as do
    rows without doc_id whose group has none.
    """
    found = similar_documents(docs.select("doc_id", "text"))
    stay = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id"), (F.col("n_shingles") > 0).alias("has_words")).distinct()
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"),
                       F.coalesce(F.col("text").rlike(WORD), F.lit(False)).alias("words"))
    rows = rows.join(stay, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("words") == F.col("has_words")))
    nth = F.row_number().over(Window.partitionBy("doc_id", "words").orderBy(F.xxhash64("row")))
    return rows.withColumn("nth", nth).where((F.col("nth") == 1) | ~F.col("words") | F.col("doc_id").isNull()) \
        .select("row.*")
