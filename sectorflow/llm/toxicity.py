"""Toxic texts, also where abuse is disguised: words are restored first and scored then.

Disguised words (`id10t`, `i d i o t`, `idiooot`) are read as what a noisy channel made of plain ones.
The letters that each character may stand for form a lattice, in which a space or mark between letters
may end a word or not, and a Viterbi search finds the path that a character model of the corpus finds
likeliest. Restored and plain words then get weights that
labelled texts have taught, and a logistic function of their sums gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.llm.tables import annotate
from sectorflow.llm.words import ALPHA, SMALL_SLICE, SPACED, Words, hash_words, text_slices

#: Letters that a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Labelled texts that the weights are learned from, at most; they are chosen by a hash of their id.
SAMPLE_ROWS = 10_000
#: Bytes of the word beginnings that get weights besides whole words.
BEGINNINGS = (5, 6, 7, 8)
#: Cost of reading a repeated letter as a slip.
REPEAT_COST = 2.5
SCORES = T.StructType([T.StructField("score", T.DoubleType())])

_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in STANDS_FOR]] = True
_SPACE = ~SPACED
_MARK = ~((_LETTER > 0) | _SIGN | _SPACE)
_MARK[48:58] = _MARK[128:] = False


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each two others, over all texts; 0 is any other character."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch, limit=SMALL_SLICE):
                x = _LETTER[data]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27 ** 3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "n": total[used]})

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n"))
    out = np.zeros(27 ** 3)
    for place, n in rows.collect():  # 19,683 rows at most
        out[place] = n
    return out.reshape(27, 27, 27)


@dataclass
class Restorer:
    """Finds the plain words behind a disguised string."""

    cost: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Restorer:
        smooth = counts + 0.1
        return cls(-np.log(smooth / smooth.sum(2, keepdims=True)))

    def __call__(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = self._decode(word)
        return self.known[word]

    def hidden(self, word: str) -> str:
        """The restored words without those that stand in `word` as they are."""
        plain = set(re.findall("[a-z]+", word))
        return " ".join(w for w in self(word).split() if w not in plain)

    def _decode(self, word: str) -> str:
        # state: the last two letters; value: cost so far, last character read, and the way here
        paths = {(0, 0): (0.0, "", None)}
        for c in word:
            letters = (c if "a" <= c <= "z" else "") + STANDS_FOR.get(c, "")
            after: dict = {}
            for (a, b), (cost, last, way) in paths.items():
                options = [((b, ord(x) - 96), cost + self.cost[a, b, ord(x) - 96], (way, x)) for x in letters]
                if c == last and b:
                    options.append(((a, b), cost + REPEAT_COST, way))
                if not letters:  # the word goes on, or ends here
                    options.append(((a, b), cost, way))
                    if b:
                        options.append(((b, 0), cost + self.cost[a, b, 0], (way, " ")))
                for state, total, path in options:
                    if state not in after or total < after[state][0]:
                        after[state] = (total, c, path)
            paths = after
        way, out = min(((cost + self.cost[a, b, 0], way) for (a, b), (cost, _, way) in paths.items()),
                       key=lambda x: x[0])[1], []
        while way:
            way, x = way
            out.append(x)
        return "".join(reversed(out)).strip()


def disguised_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Strings that may hide words: the text of each, its place in the list of different strings, and that list.

    They are words that mix letters with signs, have marks inside or a letter twice in a row, and runs of
    words of one letter each.
    """
    words = hash_words(data, bounds, SPACED)
    if not len(words.hash):
        return np.empty(0, np.int64), np.empty(0, np.int64), []
    letter = _LETTER[data]
    plain, sign = letter > 0, _SIGN[data]
    odd = np.zeros(len(data), bool)
    odd[1:] = plain[1:] & (letter[1:] == letter[:-1])
    odd[1:-1] |= _MARK[data[1:-1]] & (plain | sign)[2:] & ~_SPACE[data[:-2]]
    odd |= sign & (data != ord("!"))
    odd[:-1] |= sign[:-1] & plain[1:]  # other exclamation marks end a sentence

    def per_word(mark: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mark))
        return sums[words.end] - sums[words.start]

    letters, size = per_word(plain), words.end - words.start
    at = np.flatnonzero((letters >= 1) & (per_word(odd) > 0))
    _, first, which = np.unique(words.hash[at], return_index=True, return_inverse=True)
    found = [(int(words.start[i]), int(words.end[i])) for i in at[first]]
    single = np.append(np.append(False, (size == 1) & (letters + per_word(sign) == 1)), False)
    change, docs = np.flatnonzero(single[1:] != single[:-1]), []
    for a, b in zip(change[::2], change[1::2]):  # runs of words of one letter each
        cuts = [a, *[k for k in range(a + 1, b) if words.doc[k] != words.doc[k - 1]], b]
        for i, j in zip(cuts, cuts[1:]):
            if j - i >= 2:
                docs.append(int(words.doc[i]))
                found.append((int(words.start[i]), int(words.end[j - 1])))
    texts = [bytes(data[a:b]).decode("utf-8", "ignore").lower() for a, b in found]
    texts = [re.sub(r"[^a-z0-9@$|+]+$", "", re.sub(r"\s+", " ", t)) for t in texts]
    return (np.append(words.doc[at], np.array(docs, np.int64)),
            np.append(which, np.arange(len(first), len(found))), texts)


def _features(words: Words) -> list[np.ndarray]:
    return [words.hash, *words.beginnings(BEGINNINGS)]


@dataclass
class Scorer:
    """Weights of words and of their beginnings, and the logistic function of a text's sums."""

    restore: Restorer
    feature: np.ndarray
    weight: np.ndarray
    slope: np.ndarray

    def weights(self, words: Words) -> np.ndarray:
        """The largest weight that a word or one of its beginnings has; 0 for most words."""
        out = np.zeros(len(words.hash))
        if not len(self.feature):
            return out
        seen = np.zeros(1 << 16, bool)
        seen[(self.feature & np.uint64(0xFFFF)).astype(np.int64)] = True
        for hashes in _features(words):
            at = np.flatnonzero(seen[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.feature, hashes[at]), len(self.feature) - 1)
            hit = self.feature[place] == hashes[at]
            out[at[hit]] = np.maximum(out[at[hit]], self.weight[place[hit]])
        return out

    def _hidden_weights(self, odd: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sum and largest of the weights of the words that each string hides."""
        sums, peaks, at = np.zeros(len(odd)), np.zeros(len(odd)), 0
        batch = pa.RecordBatch.from_arrays([pa.array([self.restore.hidden(t) for t in odd], pa.string())], ["text"])
        for part, data, bounds in text_slices(batch):
            words = hash_words(data, bounds, ALPHA)
            weight = self.weights(words)
            sums[at:at + len(part)] = np.bincount(words.doc, weight, len(part))
            np.maximum.at(peaks, at + words.doc, weight)
            at += len(part)
        return sums, peaks

    def sums(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: a constant, its weights' log sum, their density, the largest, and its log length."""
        n = len(bounds) - 1
        words = hash_words(data, bounds, ALPHA)
        doc, weight = words.doc, self.weights(words)
        total, most = np.bincount(doc, weight, n), np.zeros(n)
        np.maximum.at(most, doc[weight > 0], weight[weight > 0])
        odd_doc, which, odd = disguised_words(data, bounds)
        if odd:
            sums, peaks = self._hidden_weights(odd)
            total += np.bincount(odd_doc, sums[which], n)
            np.maximum.at(most, odd_doc, peaks[which])
        length = np.diff(words.first) + 1
        return np.column_stack([np.ones(n), np.log1p(total), np.minimum(total / length * 20, 5), most,
                                np.log(length) / 5, np.log1p(total) * np.log(length) / 5])

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(data, bounds) @ self.slope, -30, 30)))


def _word_weights(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Features that clearly more toxic than clean texts have, and their log odds."""
    def found(label: int, known: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Features of the texts with a label, each once per text; only known ones if given."""
        at = 0
        for data, bounds in texts:
            words = hash_words(data, bounds, ALPHA)
            own = labels[at:at + len(bounds) - 1] == label
            at += len(own)
            for hashes in _features(words):
                used = np.flatnonzero((hashes != 0) & own[words.doc])
                if known is not None:
                    place = np.minimum(np.searchsorted(known, hashes[used]), len(known) - 1)
                    used = used[known[place] == hashes[used]]
                yield _once_per_text(words.doc[used], hashes[used])

    feature, toxic = np.unique(np.concatenate(list(found(1))), return_counts=True)
    feature, toxic = feature[toxic >= 4], toxic[toxic >= 4]
    if not len(feature):
        return feature, np.empty(0)
    clean = np.zeros(len(feature), np.int64)
    for hashes in found(0, feature):
        clean += np.bincount(np.searchsorted(feature, hashes), minlength=len(feature))
    n, m = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
    weight = np.log((toxic + 0.5) / (n + 1)) - np.log((clean + 0.5) / (m + 1))
    rate = (toxic + clean) / (n + m)
    z = (toxic / n - clean / m) / np.sqrt(rate * (1 - rate) * (1 / n + 1 / m) + 1e-12)
    keep = (weight > 1.5) & (z > 5)
    return feature[keep], weight[keep]


def _once_per_text(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    return hashes[np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))[:len(hashes)]]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    slope = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]),
                               x.T @ (y - p) - ridge * slope)
        slope += step
        if np.abs(step).max() < 1e-6:
            break
    return slope


def learn(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Learn to score from `labelled` (doc_id, toxic) and the texts of `docs`.

    The character model counts all texts. Word weights and the logistic function come from at most
    `sample_rows` labelled texts. The two halves of the sample teach each other's function, so that it
    meets weights as it will on new texts. Without labels of both kinds every score is the share of 1.
    """
    restore = Restorer.from_counts(letter_counts(docs))
    chosen = labelled.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [(d, b) for batch in table.to_batches() for _, d, b in text_slices(batch, limit=SMALL_SLICE)]
        found = _fitted(restore, texts, table.column("toxic").to_numpy().astype(np.int64))
        return pa.table([[x.tobytes()] for x in (found.feature, found.weight, found.slope)],
                        names=["feature", "weight", "slope"])

    model = rows.withColumn("sample", F.lit(0)).groupBy("sample").applyInArrow(
        fit, "feature binary, weight binary, slope binary").first()
    if model is None:
        return _fitted(restore, [], np.empty(0, np.int64))
    return Scorer(restore, np.frombuffer(model.feature, np.uint64), np.frombuffer(model.weight),
                  np.frombuffer(model.slope))


def _fitted(restore: Restorer, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Scorer:
    none = Scorer(restore, np.empty(0, np.uint64), np.empty(0), np.zeros(6))
    if not 0 < labels.sum() < len(labels):
        none.slope[0] = 30.0 * (1 if len(labels) and labels.all() else -1)
        return none
    starts = np.append(0, np.cumsum([len(b) - 1 for _, b in texts]))
    sides: list[tuple[list, list]] = [([], []), ([], [])]
    for (data, bounds), a in zip(texts, starts):
        middle = (len(bounds) - 1) // 2
        for side, (i, j) in enumerate(((0, middle), (middle, len(bounds) - 1))):
            if j > i:
                sides[side][0].append((data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]))
                sides[side][1].append(labels[a + i:a + j])
    x, y = [], []
    for side in (0, 1):
        if sides[side][0] and sides[1 - side][0]:
            half = Scorer(restore, *_word_weights(sides[side][0], np.concatenate(sides[side][1])), none.slope)
            x += [half.sums(d, b) for d, b in sides[1 - side][0]]
            y += sides[1 - side][1]
    slope = _logistic(np.concatenate(x), np.concatenate(y)) if x else none.slope
    return Scorer(restore, *_word_weights(texts, labels), slope)


def score_toxicity(docs: DataFrame, scorer: Scorer, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` with `score`, from 0 to 1, for every row; higher means likelier toxic.

    Null and empty texts get the score of a text without any weighted word.
    """
    held = docs.sparkSession.sparkContext.broadcast(scorer)

    def measure(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        return [pa.array(held.value.scores(data, bounds))]

    return annotate(docs, keep, SCORES, measure)


def remove_toxic(docs: DataFrame, scorer: Scorer, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns kept, that score below `threshold`."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    kept = score_toxicity(rows, scorer, ("row",)).where(F.col("score") < threshold)
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
