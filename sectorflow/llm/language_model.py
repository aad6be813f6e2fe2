"""A Katz back-off model of word pairs, learned from some texts and used to score all.

Counts are discounted by Good and Turing's estimate. What a word's followers lose goes to all words
that did not follow it, by their own probability, with a weight that makes the sum over the vocabulary
and one unknown word exactly 1. Each text is a ring of its words and one end, so every token comes
before exactly one other, and the end before the first.

Words are dealt to buckets. The pairs of a bucket's words are dealt on to parts by their other word, as
many as keep a part to about a million tokens, so that a word which begins or ends a large share of all pairs
spreads over many tasks. Pairs travel as packed arrays per slice of texts to their second word, whose own
count they take along, and are stored. Then they meet the tokens to be scored at their first word: each
token adds the logarithm of its own probability and either the gain of the pair that it begins or its back-off
weight; a text's score is the sum.

Words are known by 40 bits of a hash. Of a hundred million different words, about one in ten thousand shares
its bits with another and is counted with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sectorflow.llm.tables import stored
from sectorflow.llm.words import END, hash_words, text_slices

#: Counts up to this are discounted by count-of-counts; larger ones lose half a count.
DISCOUNTED = 5
#: Tokens whose pairs one task counts or scores, about; a bucket with more is split over several tasks.
TASK_TOKENS = 1 << 20
_WORD_BYTES = 5


def pack(x: np.ndarray, size: int, steps: bool = False) -> bytes:
    """The lowest `size` bytes of each value, byte by byte over all values, compressed.

    With `steps`, each value is kept as what it adds to the one before, which is small where values are in order.
    """
    x = np.diff(x, prepend=x.dtype.type(0)) if steps else x
    planes = x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()
    return bytes([steps]) + len(x).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(x: bytes, size: int) -> np.ndarray:
    out = np.zeros((int.from_bytes(x[1:5], "little"), 8), np.uint8)
    if len(out):
        out[:, :size] = np.frombuffer(pa.decompress(x[5:], len(out) * size, "zstd"), np.uint8).reshape(size, -1).T
    values = out.view("<u8").ravel().astype(np.uint64)
    return np.cumsum(values, dtype=np.uint64) & np.uint64((1 << 8 * size) - 1) if x[0] else values


def pack_words(words: np.ndarray) -> bytes:
    return pack(words, _WORD_BYTES, steps=True)


def pack_floats(x: np.ndarray) -> bytes:
    return pack(x.astype(np.float32).view(np.uint32), 4)


def unpack_floats(x: bytes) -> np.ndarray:
    return unpack(x, 4).astype(np.uint32).view(np.float32)


def _ring(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and next word of every token."""
    words = hash_words(data, bounds)
    n = len(bounds) - 1
    first = words.first + np.arange(n + 1)
    token = np.full(first[-1], END >> np.uint64(24), np.uint64)
    token[np.arange(len(words.hash)) + words.doc] = words.hash >> np.uint64(24)
    after = np.roll(token, -1)
    after[first[1:] - 1] = token[first[:-1]]
    return np.repeat(np.arange(n), np.diff(first)), token, after


def _grouped(group: np.ndarray, groups: int, word: np.ndarray, *then: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Order by group, word and `then`; the groups that occur, and where each lies in that order."""
    key = (group.astype(np.uint64) << np.uint64(8 * _WORD_BYTES)) | word
    order = np.lexsort((*then, key)) if then else np.argsort(key)
    ends = np.searchsorted(key[order], np.arange(groups + 1, dtype=np.uint64) << np.uint64(8 * _WORD_BYTES))
    used = np.flatnonzero(np.diff(ends))
    return order, used, [slice(ends[g], ends[g + 1]) for g in used]


def _distinct(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _joined(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The packed values of all rows."""
    return np.concatenate([np.empty(0, np.uint64), *[unpack(x.as_py(), size) for x in column]])


def _histogram(n: np.ndarray) -> np.ndarray:
    return np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)


@dataclass
class Parts:
    """How a bucket's pairs are dealt out: `first` is the number of each bucket's first part."""

    first: np.ndarray

    @property
    def buckets(self) -> int:
        return len(self.first) - 1

    def bucket(self, word: np.ndarray) -> np.ndarray:
        return (word % np.uint64(self.buckets)).astype(np.int64)

    def of(self, word: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The part in which `word` meets `other`."""
        bucket = self.bucket(word)
        # buckets take the hash's remainder, so parts take its upper bits
        return self.first[bucket] + (other >> np.uint64(16)).astype(np.int64) % np.diff(self.first)[bucket]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repeat each bucket's row for all its parts, as `part`."""
        first = F.array(*[F.lit(int(x)) for x in self.first])
        parts = F.sequence(first[F.col("bucket").cast("int")], first[F.col("bucket").cast("int") + 1] - 1)
        return rows.select("*", F.explode(parts).alias("part")).withColumn("part", F.col("part").cast("long"))


def word_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """Per bucket its words in order with their counts, their sum and number, and counts of counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch):
                word, n = np.unique(_ring(data, bounds)[1], return_counts=True)
                order, used, spans = _grouped((word % np.uint64(buckets)).astype(np.int64), buckets, word)
                yield pa.RecordBatch.from_pydict({
                    "bucket": used, "words": [pack_words(word[order][x]) for x in spans],
                    "n": [pack(n[order][x], 4) for x in spans]})

    def add(table: pa.Table) -> pa.Table:
        word, which = np.unique(_joined(table.column("words"), _WORD_BYTES), return_inverse=True)
        n = np.zeros(len(word), np.int64)
        np.add.at(n, which, _joined(table.column("n"), 4).astype(np.int64))
        return pa.table({"bucket": table.column("bucket")[:1], "words": [pack_words(word)], "n": [pack(n, 5)],
                         "tokens": [int(n.sum())], "kinds": [len(word)], "counts": [_histogram(n)]})

    rows = docs.select("text").mapInArrow(count, "bucket long, words binary, n binary")
    return rows.groupBy("bucket").applyInArrow(
        add, "bucket long, words binary, n binary, tokens long, kinds long, counts array<long>")


def dealt_parts(words: DataFrame, buckets: int) -> Parts:
    """Parts for each bucket by its tokens; one number per bucket reaches the driver."""
    parts = np.ones(buckets, np.int64)
    for bucket, tokens in words.select("bucket", "tokens").collect():
        parts[bucket] = 1 + tokens // TASK_TOKENS
    return Parts(np.append(0, np.cumsum(parts)))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What counts from 0 to DISCOUNTED are worth, by how many things were seen 1, 2, ... times.

    In small corpora some of these counts may not occur. Good and Turing's estimate is undefined then, and
    every count is worth half a count less.
    """
    worth = np.arange(DISCOUNTED + 1) - 0.5
    worth[0] = 0
    if (counts[1:] > 0).all():
        k = DISCOUNTED
        tail = (k + 1) * counts[k + 1] / counts[1]
        for r in range(1, k + 1):
            turing = (r + 1) * counts[r + 1] / counts[r]
            value = (turing - r * tail) / (1 - tail) if tail < 1 else 0
            worth[r] = value if r - 1 < value < r else worth[r]
    return worth


@dataclass
class Totals:
    """What the model needs to know of the whole training text."""

    tokens: int
    kinds: int
    word_worth: np.ndarray
    unknown: float

    def word_log(self, n: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of words seen `n` times; 0 stands for an unknown one."""
        worth = _worth(n, self.word_worth) / max(self.tokens, 1)
        return np.log(np.where(n > 0, worth, self.unknown))


def _worth(n: np.ndarray, small: np.ndarray) -> np.ndarray:
    return np.where(n <= DISCOUNTED, small[np.minimum(n, DISCOUNTED)], n - 0.5)


def _sums(rows: DataFrame, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """Sums of whole-number columns and of the lists in `counts`; a dozen numbers reach the driver."""
    row = rows.agg(*[F.sum(c) for c in columns], *[F.sum(F.get("counts", F.lit(i))) for i in range(DISCOUNTED + 2)]).first()
    numbers = np.array([x or 0 for x in row], np.int64)
    return numbers[:len(columns)], numbers[len(columns):]


def corpus_totals(words: DataFrame) -> Totals:
    (tokens, kinds), counts = _sums(words, "tokens", "kinds")
    worth = discounts(counts)
    seldom = counts[1:DISCOUNTED + 1]
    lost = (seldom * (np.arange(1, DISCOUNTED + 1) - worth[1:])).sum() + 0.5 * (kinds - seldom.sum())
    return Totals(int(tokens), int(kinds), worth, lost / tokens if tokens else 1.0)


def pair_counts(docs: DataFrame, words: DataFrame, parts: Parts) -> DataFrame:
    """Pairs with their counts and those of their second word, packed by part of their first.

    Each pair occurs once; a part has a row from every part that its pairs' second words lie in.
    """
    size = int(parts.first[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch):
                _, before, word = _ring(data, bounds)
                order, used, spans = _grouped(parts.of(word, before), size, word, before)
                before, word = before[order], word[order]
                new = _distinct(word, before)
                n = np.diff(np.append(new, len(word)))
                cuts = [slice(*np.searchsorted(new, (x.start, x.stop))) for x in spans]
                yield pa.RecordBatch.from_pydict({
                    "part": used, "words": [pack_words(word[new[x]]) for x in cuts],
                    "before": [pack_words(before[new[x]]) for x in cuts], "n": [pack(n[x], 4) for x in cuts]})

    def rate(pairs: pa.Table, known: pa.Table) -> pa.Table:
        own, count = _joined(known.column("words"), _WORD_BYTES), _joined(known.column("n"), 5).astype(np.int64)
        # a part's pairs are its largest arrays, so each is kept as one number from the start
        key = np.concatenate([np.empty(0, np.uint64), *[
            _pair_keys(np.searchsorted(own, unpack(w.as_py(), _WORD_BYTES)), unpack(x.as_py(), _WORD_BYTES))
            for w, x in zip(pairs.column("words"), pairs.column("before"))]])
        n = np.concatenate([np.empty(0, np.uint32), *[unpack(x.as_py(), 4).astype(np.uint32) for x in pairs.column("n")]])
        order = np.argsort(key)
        key, n = key[order], n[order]
        del order
        new = _distinct(key)
        n = np.add.reduceat(n, new, dtype=np.int64) if len(new) else new
        key = key[new]
        place, before = (key >> np.uint64(8 * _WORD_BYTES)).astype(np.int64), key & np.uint64((1 << 8 * _WORD_BYTES) - 1)
        word, after_n = own[place], count[place]
        del key, place
        order, used, spans = _grouped(parts.of(before, word), size, before, word)
        return pa.table({
            "part": pa.array(used, pa.int64()), "before": pa.array([pack_words(before[order[x]]) for x in spans], pa.binary()),
            "after": pa.array([pack_words(word[order[x]]) for x in spans], pa.binary()),
            "n": pa.array([pack(n[order[x]], 5) for x in spans], pa.binary()),
            "after_n": pa.array([pack(after_n[order[x]], 5) for x in spans], pa.binary()),
            "tokens": pa.array([int(n[order[x]].sum()) for x in spans], pa.int64()),
            "counts": pa.array([_histogram(n[order[x]].astype(np.int64)) for x in spans], pa.list_(pa.int64()))})

    rows = docs.select("text").mapInArrow(count, "part long, words binary, before binary, n binary")
    known = parts.spread(words.select("bucket", "words", "n")).drop("bucket")
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        rate, "part long, before binary, after binary, n binary, after_n binary, tokens long, counts array<long>")


def back_off_weights(pairs: DataFrame, words: DataFrame, totals: Totals, worth: np.ndarray, parts: Parts) -> DataFrame:
    """Per bucket its words with their counts and the logarithms of their back-off weights."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, n, after_n in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                word, which = np.unique(unpack(before, _WORD_BYTES), return_inverse=True)
                order, used, spans = _grouped(parts.bucket(word), parts.buckets, word)
                seen = np.bincount(which, _worth(unpack(n, 5).astype(np.int64), worth))[order]
                lower = np.bincount(which, np.exp(totals.word_log(unpack(after_n, 5).astype(np.int64))))[order]
                yield pa.RecordBatch.from_pydict({
                    "bucket": used, "words": [pack_words(word[order[x]]) for x in spans],
                    "seen": [seen[x].tobytes() for x in spans], "lower": [lower[x].tobytes() for x in spans]})

    def weigh(sums: pa.Table, own: pa.Table) -> pa.Table:
        words, n = _joined(own.column("words"), _WORD_BYTES), _joined(own.column("n"), 5).astype(np.int64)
        place = np.searchsorted(words, _joined(sums.column("words"), _WORD_BYTES))
        seen, lower = (np.bincount(place, np.frombuffer(b"".join(sums.column(c).to_pylist())), len(words))
                       for c in ("seen", "lower"))
        weight = np.log((1 - seen / n) / np.maximum(1 - lower, 1e-12))
        return pa.table({"bucket": own.column("bucket")[:1], "words": own.column("words"), "word_n": own.column("n"),
                         "weights": [weight.astype(np.float32).tobytes()]})

    sums = pairs.select("before", "n", "after_n").mapInArrow(add, "bucket long, words binary, seen binary, lower binary")
    return sums.groupBy("bucket").cogroup(words.select("bucket", "words", "n").groupBy("bucket")).applyInArrow(
        weigh, "bucket long, words binary, word_n binary, weights binary")


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    return place, known[place] == wanted if len(known) else np.zeros(len(wanted), bool)


def _pair_keys(place: np.ndarray, after: np.ndarray) -> np.ndarray:
    return place.astype(np.uint64) << np.uint64(8 * _WORD_BYTES) | after


def _adder(totals: Totals, worth: np.ndarray, id_type: T.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums the share of one part's tokens in each text's scores."""
    def add(tokens: pa.Table, model: pa.Table) -> pa.Table:
        out = []
        words, n = _joined(model.column("words").drop_null(), _WORD_BYTES), _joined(model.column("word_n").drop_null(), 5).astype(np.int64)
        weights = np.frombuffer(b"".join(model.column("weights").drop_null().to_pylist()), np.float32).astype(np.float64)
        keys, worths = [np.empty(0, np.uint64)], [np.empty(0, np.float32)]
        for before, after, pair_n, after_n in zip(*[model.column(c).drop_null() for c in ("before", "after", "n", "after_n")]):
            place = np.searchsorted(words, unpack(before.as_py(), _WORD_BYTES))
            keys.append(_pair_keys(place, unpack(after.as_py(), _WORD_BYTES)))
            own, own_after = unpack(pair_n.as_py(), 5).astype(np.int64), unpack(after_n.as_py(), 5).astype(np.int64)
            worths.append((np.log(_worth(own, worth) / n[place]) - totals.word_log(own_after)).astype(np.float32))
        pairs, gains = np.concatenate(keys), np.concatenate(worths)
        del keys, worths
        order = np.argsort(pairs)
        pairs, gains = pairs[order], gains[order]
        del order
        for i in range(len(tokens)):
            r = tokens.slice(i, 1).to_pylist()[0]
            if r["texts"] is None:
                out.append(r | {"score": None, "base": None, "known": None})
                continue
            text, times = unpack(r["texts"], 2).astype(np.int64), unpack(r["times"], 4).astype(np.int64)
            word = unpack(r["words"], _WORD_BYTES)
            place, known = _find(words, word)
            count = np.where(known, n[place] if len(n) else 0, 0)
            score = totals.word_log(count)
            if len(n):
                pair, paired = _find(pairs, _pair_keys(place, unpack(r["after"], _WORD_BYTES)))
                own = np.where(known, weights[place], 0)
                score += np.where(known & paired, gains[pair] if len(gains) else 0, own)
            base = np.log((count + 0.5) / (totals.tokens + 0.5 * (totals.kinds + 1)))
            used, of = np.unique(text, return_inverse=True)
            score, base, known = (np.bincount(of, np.repeat(x, times)) for x in (score, base, known))
            out.append(r | {"texts": pack(used, 2, steps=True), "score": pack_floats(score), "base": pack_floats(base),
                            "known": pack(known, 4)})
        return pa.table({c: pa.array([r[c] for r in out], kind) for c, kind in kinds.items()})

    kinds = {f.name: f.type for f in to_arrow_schema(_sums_schema(id_type))}
    return add


def _sums_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("slice", T.LongType()), *[T.StructField(c, T.BinaryType()) for c in (
            "texts", "score", "base", "known")],
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.LongType()))])


def _tokens(docs: DataFrame, parts: Parts, tasks: np.ndarray) -> DataFrame:
    """Per slice of texts: one row with its documents, and one per part with its tokens.

    `words` and `after` have each different pair once, `times` how often it occurs, and `texts` where.
    `tasks` says over how many tasks the tokens of each part are spread, slice by slice.
    """
    schema = T.StructType([
        T.StructField("slice", T.LongType()), T.StructField("part", T.LongType()), T.StructField("task", T.LongType()),
        *[T.StructField(c, T.BinaryType()) for c in ("texts", "words", "after", "times")],
        *_sums_schema(docs.schema["doc_id"].dataType)[-2:]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                text, word, after = _ring(data, bounds)
                order, used, spans = _grouped(parts.of(word, after), len(tasks), word, after)
                text, word, after, none = text[order], word[order], after[order], [None] * len(used)
                new = _distinct(word, after)
                times = np.diff(np.append(new, len(word)))
                cuts = [slice(*np.searchsorted(new, (x.start, x.stop))) for x in spans]
                yield pa.RecordBatch.from_pydict({
                    "slice": [slice_no] * (len(used) + 1), "part": [-1 - slice_no, *used],
                    "task": [0, *(slice_no % tasks[used])],
                    "texts": [None, *[pack(text[x], 2) for x in spans]],
                    "words": [None, *[pack_words(word[new[x]]) for x in cuts]],
                    "after": [None, *[pack_words(after[new[x]]) for x in cuts]],
                    "times": [None, *[pack(times[x], 4) for x in cuts]],
                    "doc_ids": [part.column(0).to_pylist(), *none],
                    "sizes": [np.bincount(text, minlength=len(part)), *none]}, schema=arrow)
                slice_no += 1

    return docs.select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class Model:
    """`words` has each bucket's words with their weights, `pairs` the pairs by part; both are stored."""

    totals: Totals
    pair_worth: np.ndarray
    parts: Parts
    words: DataFrame
    pairs: DataFrame


def learn(training: DataFrame, buckets: int) -> Model:
    words = stored(word_counts(training, buckets), "word-counts")
    totals, parts = corpus_totals(words), dealt_parts(words, buckets)
    pairs = stored(pair_counts(training, words, parts), "pair-counts")
    worth = discounts(_sums(pairs)[1])
    return Model(totals, worth, parts, stored(back_off_weights(pairs, words, totals, worth, parts), "back-off"), pairs)


def score_texts(docs: DataFrame, training: DataFrame, buckets: int | None = None) -> DataFrame:
    """Score every document with a model learned from the texts of `training`.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training texts have),
    train_tokens, base_score and score, both as logarithms to base 10. `base_score` takes each token's
    smoothed share of the training tokens, `score` the back-off model. A null or empty text is one
    token, its end. Repeated rows are scored each. Without training texts every token is unknown and has
    probability 1 in the model. `buckets` is the number of parts of the model's tables, before large ones
    are split; the session's shuffle partitions by default.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = learn(training, buckets)
    totals, parts, pairs = model.totals, model.parts, model.pairs
    tasks = np.ones(parts.first[-1], np.int64)
    for part, tokens in pairs.groupBy("part").agg(F.sum("tokens")).collect():  # a number per part
        tasks[part] = 1 + tokens // TASK_TOKENS
    tokens = _tokens(docs, parts, tasks)
    spread = F.element_at(F.array(*[F.lit(int(x)) for x in tasks]), F.col("part").cast("int") + 1)
    known = parts.spread(model.words).drop("bucket").unionByName(
        pairs.drop("tokens", "counts"), allowMissingColumns=True).withColumn(
        "task", F.explode(F.sequence(F.lit(0).cast("long"), spread.cast("long") - 1)))
    id_type = docs.schema["doc_id"].dataType
    sums = tokens.groupBy("part", "task").cogroup(known.groupBy("part", "task")).applyInArrow(
        _adder(totals, model.pair_worth, id_type), _sums_schema(id_type))

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["texts"] is None)
        n = len(own["sizes"])
        score, base, known = np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
        for r in rows:
            if r["texts"] is not None:
                at = unpack(r["texts"], 2).astype(np.int64)
                score[at] += unpack_floats(r["score"])
                base[at] += unpack_floats(r["base"])
                known[at] += unpack(r["known"], 4).astype(np.int64)
        ids = table.column("doc_ids").combine_chunks().drop_null().flatten()
        return pa.table([ids, pa.array(own["sizes"], pa.int64()), pa.array(known),
                         pa.array(np.full(n, totals.tokens)), pa.array(base / np.log(10)),
                         pa.array(score / np.log(10))], names=schema.names)

    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in (
        "n_tokens", "n_known", "train_tokens")], *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]])
    return sums.groupBy("slice").applyInArrow(gather, schema)
