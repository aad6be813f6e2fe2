"""Long passages that occur again anywhere in the corpus, removed byte by byte.

A passage is any string of `length` bytes; one is removed wherever it stands if it also starts at
another place. Equal strings have the same smallest hash among the short strings in them. So windows
with one such smallest hash form a segment, and only segments whose hash occurs twice can hold repeats.
Those segments are gathered by that hash. A run-length index over each such collection, which is highly
repetitive, then streams the longest match of every place with another, and long ones are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.tables import stored
from sectorflow.llm.words import string_equality, string_hashes, text_slices

PASSAGE_BYTES = 400
#: Length of the short strings whose smallest hash stands for a passage.
ANCHOR_BYTES = 48


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The least of the `size` values from each place on."""
    n = len(x) - size + 1
    padded = np.full(-(-len(x) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def _occurrences(data: np.ndarray, first: np.ndarray, last: np.ndarray, least: np.ndarray,
                 length: int, anchor: int) -> np.ndarray:
    """How often each segment holds the short string that stands for it; periodic text has it often."""
    if not len(first):
        return np.empty(0, np.int64)
    short = string_hashes(data, anchor)
    known, of_segment = np.unique(least, return_inverse=True)
    seen = np.zeros(1 << 20, bool)
    seen[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(seen[(short & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, short[at]), len(known) - 1)
    hit = known[place] == short[at]
    found = np.sort((place[hit] << 40) | at[hit])
    low = np.searchsorted(found, (of_segment << 40) | first)
    return np.searchsorted(found, (of_segment << 40) | (last + length - anchor), "right") - low


def segments(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest hash: text, first and last window start, and the hash."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    least = _sliding_least(string_hashes(data, anchor), length - anchor + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    inside = np.arange(len(least)) + length <= bounds[1:][text]
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.append(inside[:-1] & (new[1:] | ~inside[1:]), inside[-1:]))
    return text[first], first, ends, least[first]


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of some strings, with samples at the ends of runs.

    Rows of the transform are the suffixes in order, each with the byte before it. Two neighbouring rows
    with the same byte stay neighbours when that byte joins them, and match one byte more. So only where
    a run ends and the next begins is the match of two neighbours stored: at the place in the text where
    it starts. From there on the longest match shrinks by one per byte until the next sample.
    """

    def __init__(self, strings: list[bytes], length: int):
        self.length = length
        size = np.array([len(x) for x in strings])
        self.start = np.append(0, np.cumsum(size + 1))[:-1]
        # bytes above 0xF7 do not occur in UTF-8, so each can move up by one and leave 0 for the ends
        self.text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
        self.ends = self.start + size
        order = self._suffixes()
        before = self.text[order - 1]
        self.runs = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (before[1:] == 0)))
        self.heads = before[self.runs]
        upper, lower = order[self.runs[1:] - 1], order[self.runs[1:]]
        match = self._common(upper, lower)
        self.samples = ((upper, match), (lower, match))

    def _end_of(self, at: np.ndarray) -> np.ndarray:
        return self.ends[np.searchsorted(self.ends, at)]

    def _suffixes(self) -> np.ndarray:
        """Suffixes in order, by doubling the length they are sorted on; a string ends before all others."""
        n = len(self.text)
        every = np.arange(n)
        end = np.repeat(self.ends, np.diff(np.append(self.start, n)))
        padded = np.append(self.text, np.zeros(8, np.uint8))
        key = np.zeros(n, np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | np.where(every + k < end, padded[k:k + n], 0).astype(np.uint64)
        order = np.argsort(key, kind="stable")
        new = np.append(True, key[order[1:]] != key[order[:-1]])
        new[:len(self.ends)] = True
        rank, k = np.empty(n, np.int64), 8
        while True:
            group = np.maximum.accumulate(np.where(new, every, 0))
            rank[order] = group
            slots = np.flatnonzero(~new | np.append(~new[1:], False))
            if not len(slots):
                return order
            rows = order[slots]
            pair = (rank[rows] << 32) | rank[np.minimum(rows + k, end[rows])]
            by = np.argsort(pair)
            order[slots], pair = rows[by], pair[by]
            new[slots] = np.append(True, pair[1:] != pair[:-1])
            k *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at `a` and `b` share; 0 where they are too few to count."""
        most = np.minimum(self._end_of(a) - a, self._end_of(b) - b)
        out = np.zeros(len(a), np.int64)
        at = np.flatnonzero(most >= self.length)
        equal = string_equality(self.text)
        at = at[equal(a[at], b[at], np.full(len(at), self.length))]
        low, high = np.full(len(at), self.length), most[at]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = equal(a[at], b[at], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[at] = low
        return out

    def long_matches(self) -> np.ndarray:
        """Whether a match of `length` bytes with another place starts at each place of the text."""
        long = np.zeros(len(self.text), bool)
        every = np.arange(len(self.text))
        for places, match in self.samples:
            value = np.full(len(self.text), -1, np.int64)
            value[places] = match
            latest = np.maximum.accumulate(np.where(value >= 0, every, 0))
            long |= value[latest] - (every - latest) >= self.length
        return long


def _windows(table: pa.Table, length: int) -> pa.Table:
    """Of the segments in one bucket, the spans of windows that start at another place too."""
    keys = np.column_stack([table.column("text_key").to_numpy(), table.column("start").to_numpy()])
    _, once = np.unique(keys, axis=0, return_index=True)  # rows that repeat a document repeat its segments
    keys, held = keys[once], table.column("bytes").take(pa.array(once)).combine_chunks().dictionary_encode()
    strings, which = held.dictionary.to_pylist(), held.indices.to_numpy()
    index = RunIndex(strings, length)
    copies = np.bincount(which, minlength=len(strings)) > 1
    long = index.long_matches()
    for start, end in zip(index.start[copies], index.ends[copies]):
        long[start:end - length + 1] = True
    first, last = np.flatnonzero(long & ~np.append(False, long[:-1])), np.flatnonzero(long & ~np.append(long[1:], False))
    string = np.searchsorted(index.ends, first)
    begin = np.searchsorted(string, np.arange(len(strings) + 1))
    count = np.diff(begin)[which]
    own = np.repeat(np.arange(len(which)), count)
    span = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + begin[which][own]
    shift = keys[own, 1] - index.start[which[own]]
    return pa.table({"text_key": keys[own, 0], "start": first[span] + shift, "end": last[span] + shift + length})


def repeated_spans(texts: DataFrame, length: int = PASSAGE_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Per distinct text (`text_key`) its spans of repeated passages, as arrays of `start` and `end`.

    `texts` has text_key, doc_id and text. A text that several rows have is repeated as a whole.
    """
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                text, first, last, least = segments(data, bounds, length, anchor)
                times = _occurrences(data, first, last, least, length, anchor)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text)), pa.array(least.view(np.int64)), pa.array(times)],
                    ["text_key", "anchor", "times"])

    found = stored(texts.select("text_key", "text").mapInArrow(find, "text_key long, anchor long, times long"), "anchors")
    again = found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    wanted = found.join(again, "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    copies = texts.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"), F.first(F.octet_length("text")).alias("size"))
    chosen = copies.join(wanted, "text_key").select("text_key", F.col("doc_id").alias("of_doc"), "anchors")
    rows = texts.withColumnRenamed("text_key", "key").join(
        chosen, (F.col("key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                text, first, last, least = segments(data, bounds, length, anchor)
                lists = part.column(2)
                flat = np.asarray(lists.flatten()).view(np.uint64)
                of = np.repeat(np.arange(len(part), dtype=np.uint64), np.asarray(lists.value_lengths()))
                keep = np.isin(least + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                               flat + of * np.uint64(0x9E3779B97F4A7C15))
                text, first, last, least = text[keep], first[keep], last[keep], least[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array((least % np.uint64(buckets)).astype(np.int64)), part.column(0).take(pa.array(text)),
                    pa.array(first - bounds[text]),
                    pa.array([data[a:b + length].tobytes() for a, b in zip(first, last)], pa.binary())],
                    ["bucket", "text_key", "start", "bytes"])

    parts = rows.select("text_key", "text", "anchors").mapInArrow(
        cut, "bucket long, text_key long, start long, bytes binary")
    spans = parts.groupBy("bucket").applyInArrow(lambda t: _windows(t, length), "text_key long, start long, end long")
    whole = copies.where((F.col("rows") > 1) & (F.col("size") >= length)).select(
        "text_key", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    return spans.union(whole).groupBy("text_key").agg(_union(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _union(spans: Column) -> Column:
    """Spans that overlap or touch, joined into maximal ones, in order."""
    start = F.struct(F.lit(-1).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("done"))

    def closed(s: Column) -> Column:
        return F.when(s["end"] >= 0, F.array_append(s["done"], F.struct(
            s["start"].alias("start"), s["end"].alias("end")))).otherwise(s["done"])

    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        F.when(x["start"] <= s["end"], s["start"]).otherwise(x["start"]).alias("start"),
        F.greatest(s["end"], x["end"]).alias("end"),
        F.when(x["start"] <= s["end"], s["done"]).otherwise(closed(s)).alias("done")), closed)


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """doc_id of every document, with `removed` (spans in bytes) and `kept` (the other bytes).

    Passages are judged on the texts as they come, so every copy of one goes, the first included.
    Null and empty texts, and those shorter than a passage, stay as they are. Repeated rows are copies
    of each other. Matches never cross from one document to the next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    spans = repeated_spans(texts, length)
    joined = texts.join(spans, "text_key", "left").withColumn(
        "removed", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")))
    data = F.col("text").cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
    kept = F.aggregate("removed", start, lambda s, x: F.struct(x["end"].alias("at"), F.concat(
        s["kept"], _bytes(data, s["at"], x["start"])).alias("kept")),
        lambda s: F.concat(s["kept"], _bytes(data, s["at"], F.octet_length("text"))))
    return joined.select("doc_id", "removed", F.when(F.size("removed") > 0, kept).otherwise(data).alias("kept"))


def _bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
