"""A trie of conversations that begin alike, for storing or computing shared beginnings once.

Equal conversations collapse into one weighted sequence first. Sequences that another one continues are
told from leaves by an anti-join, and then every beginning of a sequence adds its weight to its node. So
work grows with the different sequences, however many conversations copy them.

A beginning is known by its length and 128 bits: the exclusive or of a hash of each turn with its place.
Such sums run over a long conversation in blocks, so that no task needs all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.llm.tables import stored

NODE = ["depth", "key_a", "key_b"]
#: Turns of a conversation that one window runs over.
BLOCK_TURNS = 10_000
#: Range of ids that are joined into one string before they are hashed.
BLOCK_IDS = 4_096


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, `pos` from 1 by turn (null first), two hashes of role and text, and the text's characters.

    A null role or text is empty. Turns with one number are ordered by role and text.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("range_no"), F.monotonically_increasing_id().alias("place"),
        F.xxhash64("role", "text").alias("hash_a"), F.xxhash64("text", F.lit(1), "role").alias("hash_b"),
        F.length("text").cast("long").alias("chars")), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("conv_id", "range_no").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    ranges = ranges.select("conv_id", "range_no", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("start")).alias("shift"))
    return placed.join(ranges, ["conv_id", "range_no"]).select(
        "conv_id", (F.col("place") + F.col("shift")).alias("pos"), "hash_a", "hash_b", "chars")


def with_shared_beginning(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """Replace the first turns of every conversation by those of its base conversation.

    `base` and `shared` are expressions of conv_id: the other conversation, and how many turns come from
    it, at most `most_shared`. A base with fewer turns gives all it has; an absent one gives none. Every
    conversation also gets a row with `pos` 0, without text, so that none vanishes.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    plan = sizes.select("conv_id", base.alias("base_id"), shared.cast("long").alias("shared")).join(
        sizes.select(F.col("conv_id").alias("base_id"), "n"), "base_id", "left").select(
        "conv_id", "base_id", "shared", F.least("shared", F.coalesce("n", F.lit(0))).alias("taken"))
    columns = ["hash_a", "hash_b", "chars"]
    begins = turns.where(F.col("pos") <= most_shared).withColumnRenamed("conv_id", "base_id")
    taken = plan.join(begins, "base_id").where("pos <= taken").select("conv_id", "pos", *columns)
    own = turns.join(plan, "conv_id").where("pos > shared").select(
        "conv_id", (F.col("pos") - F.col("shared") + F.col("taken")).alias("pos"), *columns)
    zero = F.lit(0).cast("long")
    return taken.union(own).union(sizes.select("conv_id", *[zero.alias(c) for c in ("pos", *columns)]))


def _running(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add running values of some aggregates over each conversation by `pos`, the row included.

    Each aggregate is an exclusive or or a sum, named for what it runs over.
    """
    rows = rows.withColumn("block", F.floor(F.col("pos") / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[f(F.col(c)).alias(c) for c, f in sums.items()])
    blocks = blocks.select("conv_id", "block", *[
        F.coalesce(f(F.col(c)).over(before), F.lit(0)).alias(f"{c}_start") for c, f in sums.items()])
    joined = rows.join(blocks, ["conv_id", "block"])

    def added(c: str, f) -> Column:
        within = f(F.col(c)).over(inside)
        return F.col(f"{c}_start").bitwiseXOR(within) if f is F.bit_xor else F.col(f"{c}_start") + within

    return joined.select(*rows.drop("block").columns, *[added(c, f).alias(f"{c}_sum") for c, f in sums.items()])


def hashed_ids(members: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its members' ids in ascending order, joined by commas.

    Ids are joined in blocks by many tasks. Then one task per node runs over its blocks and keeps only
    the state of the hash, as that hash can't be computed in parts.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = members.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(done)
        yield _rows([] if node is None else [(*node, state.hexdigest())])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(
        run, "depth long, key_a long, key_b long, ends_sha256 string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(4)],
        [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations in `turns`, from the empty one on.

    `turns` has conv_id, pos (0 for a row without text, then 1, 2, ...), hash_a, hash_b and chars. A node
    is named by its depth and conv_id, the smallest of its members, which are all conversations that begin
    with it. The other columns: parent_conv_id (null for the root), n_convs (members), n_children, n_leaves
    (nodes without children below it, itself included), saved_tokens (characters that need not be stored
    again below it, its own last turn included) and ends_sha256 (of the members that end there). Without
    turns there are no rows.
    """
    item = {"key_a": F.xxhash64("pos", "hash_a", "hash_b"), "key_b": F.xxhash64("hash_b", "pos", "hash_a")}
    nothing = F.col("pos") == 0
    turns = stored(turns.select("conv_id", "pos", "chars", *[
        F.when(nothing, 0).otherwise(x).alias(c) for c, x in item.items()]), "rebuilt-turns")
    whole = stored(turns.groupBy("conv_id").agg(
        F.max("pos").alias("depth"), F.bit_xor("key_a").alias("key_a"), F.bit_xor("key_b").alias("key_b"),
        F.sum("chars").alias("total")), "whole-conversations")
    sequences = stored(whole.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("total")), "sequences")

    wanted = sequences.select("conv_id", "weight", "total", F.col("depth").alias("size"))
    beginnings = _running(turns.join(wanted, "conv_id"), {"key_a": F.bit_xor, "key_b": F.bit_xor, "chars": F.sum})
    beginnings = stored(beginnings.select(
        "conv_id", "weight", "total", "size", F.col("pos").alias("depth"),
        F.col("key_a_sum").alias("key_a"), F.col("key_b_sum").alias("key_b"),
        F.col("key_a_sum").bitwiseXOR(F.col("key_a")).alias("parent_a"), F.col("key_b_sum").bitwiseXOR(F.col("key_b")).alias("parent_b"),
        (F.col("chars_sum") - F.col("chars")).alias("before")), "beginnings")
    nodes = stored(beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), *[
            F.min(c).alias(c) for c in ("parent_a", "parent_b", "before")]), "nodes")

    continued = beginnings.where("depth < size").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # each node counts once with the sequence it is named for; those nodes are the sequence's last ones
    named = nodes.groupBy("conv_id").agg(F.min("before").alias("own_before"))
    below = beginnings.join(wanted.select("conv_id").join(leaves, "conv_id", "left").join(named, "conv_id", "left"), "conv_id")
    once = F.col("total") - F.greatest("before", F.coalesce("own_before", "total"))
    below = below.groupBy(*NODE).agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - once).alias("saved_tokens"))

    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(below, NODE) \
        .join(children, NODE, "left").join(hashed_ids(whole), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
