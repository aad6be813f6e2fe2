"""Words of whole texts as 64-bit hashes, computed on Arrow batches with numpy.

A batch's texts lie in one byte buffer. Words, their bounds and their hashes come from a few passes
over that buffer, so no Python object is made per word. Texts are taken in slices of a few
megabytes, which bounds a task's memory; a longer text is a slice of its own. Arrays with a value per
byte are made for a small piece of a slice at a time, so only those with a value per word grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: Slice size for work that makes arrays with a value per byte.
SMALL_SLICE = 1 << 20
#: Bytes that are hashed at a time.
PIECE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 15
#: Marks the end of a text where a job counts that as a token of its own.
END = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64


def _class(*separators: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in separators:
        table[first:last + 1] = False
    return table


#: Bytes of words that white space separates: `[^\x20\x09-\x0D]+`.
SPACED = _class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of letters alone, with every byte outside ASCII.
ALPHA = _class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Bytes of words of letters and digits; every byte outside ASCII counts as a letter.
ALNUM = _class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=1)
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(PIECE_BYTES + 1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those that fit a piece are kept."""
    return _piece_powers() if size <= PIECE_BYTES + 1 else _powers_to(size)


def _prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return sums


@dataclass
class Words:
    """Words of some texts in order; `doc` is a word's text, `start` and `end` its bytes."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: words before each text, and the total
    first: np.ndarray
    _text: np.ndarray

    def beginnings(self, sizes: Sequence[int]) -> Iterator[np.ndarray]:
        """For each of the ascending `sizes`: the hash of each word's first bytes as a word of its own.

        It is 0 where a word is shorter.
        """
        up, total = _powers(max(sizes))[0], np.zeros(len(self.start), np.uint64)
        for k in range(max(sizes)):
            total += _BYTE[self._text[np.minimum(self.start + k, len(self._text) - 1)]] * up[k]
            if k + 1 in sizes:
                yield np.where(self.end - self.start > k, mix(total), np.uint64(0))

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at some places as text, in the case that was hashed."""
        size = self.end[at] - self.start[at]
        ends = np.append(0, np.cumsum(size))
        data = self._text[np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes of their texts and each text's bounds; null is empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.null_count:  # a null may keep bytes in the buffer
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, at + SLICE_TEXTS)
        yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def hash_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = SPACED,
               lower: bool = True) -> Words:
    """The words of texts that lie one after another in `data`."""
    n = len(data)
    raw = data.tobytes().translate(_LOWER) if lower else data.tobytes()
    text = np.frombuffer(raw, np.uint8)
    inside = np.zeros(n + 2, bool)  # with a separator at either end
    inside[1:-1] = np.frombuffer(raw.translate(letters.tobytes()), bool)
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes, at = np.empty(len(start), np.uint64), 0
    while at < len(start):  # a piece holds whole words, one at least
        to = max(at + 1, int(np.searchsorted(end, start[at] + PIECE_BYTES, "right")))
        a, b = start[at:to] - start[at], end[at:to] - start[at]
        up, down = _powers(int(b[-1]) + 1)
        sums = _prefix_sums(text[start[at]:end[to - 1]], up)
        hashes[at:to] = mix((sums[b] - sums[a]) * down[a])
        at = to
    first = np.searchsorted(start, bounds)
    return Words(np.repeat(np.arange(len(bounds) - 1), np.diff(first)), start, end, hashes, first, text)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` values that start at each place; places near the end are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes that start at each place; places near the end are left out."""
    n = max(len(data) - size + 1, 0)
    out, step = np.empty(n, np.uint64), max(PIECE_BYTES - size, size)
    for at in range(0, n, step):
        part = data[at:at + step + size - 1]
        up, down = _powers(len(part) + 1)
        sums, m = _prefix_sums(part, up), len(part) - size + 1
        out[at:at + m] = mix((sums[size:] - sums[:m]) * down[:m])
    return out


def string_equality(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells whether the strings of given lengths at two places in `data` are equal."""
    up = _powers(len(data) + 1)[0]
    sums = _prefix_sums(data, up)

    def equal(a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (sums[a + size] - sums[a]) * up[b] == (sums[b + size] - sums[b]) * up[a]

    return equal
