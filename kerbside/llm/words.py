"""Words and shingles of whole Arrow text columns as numpy arrays of 64-bit hashes.

Everything works on the UTF-8 bytes of a column at once, so no Python object is made
per word.  Byte classes name the bytes that words consist of; A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """True for each byte outside the inclusive ranges given."""
    table = np.ones(256, bool)
    for low, high in separators:
        table[low : high + 1] = False
    return table


# words end at white space
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
# words are runs of letters, digits and non-ASCII characters
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words in text order: their documents (row numbers), byte ranges and hashes."""

    n_docs: int
    bytes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """All words of a string column.  Null and empty texts have none."""
    raw, offsets = text_bytes(texts)
    inside = word_bytes[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(raw)]
    first[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # blocks that end with a word bound the memory, however long the texts
        to = max(at + 1, int(np.searchsorted(end, start[at] + _BLOCK, "right")))
        low, high = start[at], end[to - 1]
        up, down = _power(max(_BLOCK, int(high - low)) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((_LOWER[raw[low:high]].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        begin, stop = start[at:to] - low, end[at:to] - low
        hashes[at:to] = (sums[stop] - sums[begin]) * down[begin]
        at = to
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(len(texts), raw, doc, start, end, mix(hashes))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``size`` words, in text order.

    A document with fewer words, but not none, has its whole word sequence as its only one.
    """
    h, doc = words.hash, words.doc
    counts = words.counts()
    begins = np.concatenate([[0], np.cumsum(counts)])[:-1]

    def run(at: np.ndarray, length: int) -> np.ndarray:
        total = np.full(len(at), length, np.uint64)
        for k in range(length):
            total = total * np.uint64(_MULTIPLIER) + h[at + k]
        return mix(total)

    whole = np.flatnonzero(doc[: max(0, len(doc) - size + 1)] == doc[size - 1 :]) if len(doc) >= size else np.zeros(0, np.int64)
    docs, hashes = [doc[whole]], [run(whole, size)]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        docs.append(short)
        hashes.append(run(begins[short], length))
    if sum(map(len, docs[1:])) == 0:
        return docs[0], hashes[0]
    doc, value = np.concatenate(docs), np.concatenate(hashes)
    order = np.argsort(doc, kind="stable")
    return doc[order], value[order]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so many text bytes each (one row at least)."""
    sizes = np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
