"""Spelling variants of words: near words found in a trie of letter-group counts.

A word's vector says how often the letters of each group occur in it.  One inserted,
deleted or replaced letter raises at most one count by one and lowers at most one by one.
The words are arranged in a trie by successive counts, and a search goes down, depth first,
while what a branch has more than the word, and what it has less, are one each at most.
The words in the leaves that it reaches are then compared letter by letter.

The top of the trie, the nodes with more words than a task should hold, is known to all
tasks.  Each subtree below it is one group of a shuffle, with the words that may have near
ones there as its visitors.  A subtree never grows with the vocabulary; the top has at
most ``len(LETTER_GROUPS) * MOST_SUBTREES`` nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import stored
from kerbside.llm.words import slices, text_bytes

# Letters counted together, the most telling ones first; all other letters form one more group.
LETTER_GROUPS = ("e", "t", "a", "i", "n", "s", "o", "r", "h", "l", "c", "d", "u", "gm", "bfp", "vwy")
SUBTREE_WORDS = 1 << 15
MOST_SUBTREES = 10_000

_GROUP = np.full(256, len(LETTER_GROUPS), np.uint8)
for _number, _letters in enumerate(LETTER_GROUPS):
    _GROUP[list(_letters.encode())] = _number
_DEPTH = len(LETTER_GROUPS) + 1
_LEAF_WORDS = 64
_PAIR_BYTES = 1 << 24

_LATIN = np.zeros(256, bool)
_LATIN[65:91] = _LATIN[97:123] = True


def letter_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) in bytes of the maximal runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    lead = raw == 0xC3  # the first byte of each letter from U+00C0 to U+00FF, and of no other
    inside = _LATIN[raw] | lead
    inside[1:] |= lead[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(raw)], offsets[1:][offsets[1:] > 0] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _long_words(texts: pa.Array, least_letters: int) -> pa.Array:
    """All words of a column with so many letters, A-Z in lower case."""
    raw, offsets = text_bytes(texts)
    start, end = letter_runs(raw, offsets)
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    keep = letters[end] - letters[start] >= least_letters
    start, end = start[keep], end[keep]
    marks = np.zeros(len(raw) + 1, np.int8)
    marks[start] += 1
    marks[end] -= 1
    chosen = raw[np.cumsum(marks[:-1], dtype=np.int8).view(bool)]
    chosen = chosen + np.uint8(32) * ((chosen >= 65) & (chosen <= 90))
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(chosen)])


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are maximal runs of Latin letters (A-Z in lower case, U+00C0 to U+00FF as they are) of
    at least ``least_letters``; rarer ones than ``least_count`` are left out.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                found = pc.value_counts(_long_words(part.column("text"), least_letters))
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Words:
    """Words as Latin-1 letters, one after the other, with their vectors."""

    def __init__(self, words: pa.Array):
        raw, offsets = text_bytes(words)
        lead = raw == 0xC3
        after = np.zeros(len(raw), np.uint8)
        after[1:] = lead[:-1]
        self.letters = (raw + after * np.uint8(0x40))[~lead]
        self.ends = (offsets - np.concatenate([[0], np.cumsum(lead)])[offsets]).astype(np.int64)
        self.length = np.diff(self.ends)
        owner = np.repeat(np.arange(len(words)), self.length)
        counts = np.bincount(owner * _DEPTH + _GROUP[self.letters], minlength=len(words) * _DEPTH)
        self.vector = np.minimum(counts, 255).astype(np.int16).reshape(-1, _DEPTH)


def _shared_ends(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """The letters that word pairs share at their start plus those at their end."""
    width = int(min(a.length[i].max(), b.length[j].max()))
    least = np.minimum(a.length[i], b.length[j])
    step = np.arange(width)
    outside = step >= least[:, None]
    total = np.zeros(len(i), np.int64)
    for at in (lambda w, k: w.ends[k][:, None] + step, lambda w, k: w.ends[k + 1][:, None] - 1 - step):
        x, y = (w.letters[np.clip(at(w, k), 0, len(w.letters) - 1)] for w, k in ((a, i), (b, j)))
        differs = np.concatenate([(x != y) | outside, np.ones((len(i), 1), bool)], axis=1)
        total += differs.argmax(axis=1)
    return total


def _one_letter_apart(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, deleted or replaced letter turns one word of a pair into the other."""
    near = np.zeros(len(i), bool)
    longest = np.maximum(a.length[i], b.length[j])
    order = np.argsort(longest, kind="stable")
    at = 0
    while at < len(order):
        to = at + max(1, int(_PAIR_BYTES // (16 * longest[order[at]])))
        to = min(to, max(at + 1, int(np.searchsorted(longest[order], 2 * longest[order[at]], "right"))))
        pairs = order[at:to]
        shared = _shared_ends(a, i[pairs], b, j[pairs])
        near[pairs] = (shared >= longest[pairs] - 1) & (shared < 2 * longest[pairs])
        at = to
    return near


def near_pairs(members: _Words, visitors: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(visitor, member) numbers of near words, from a depth-first search of the members' trie.

    All visitors go down together; at each node those stay whose surplus and deficit are one at most.
    """
    order = np.lexsort(members.vector.T[::-1])
    counts = members.vector[order]
    everyone = np.arange(len(visitors.length))
    stack = [(0, len(order), 0, everyone, np.zeros(len(everyone), np.int16), np.zeros(len(everyone), np.int16))]
    while stack:
        low, high, level, guests, surplus, deficit = stack.pop()
        if level < _DEPTH and high - low > _LEAF_WORDS:
            column = counts[low:high, level]
            cuts = low + np.flatnonzero(np.diff(column, prepend=-1))
            own = visitors.vector[guests, level]
            for a, b in zip(cuts, [*cuts[1:], high], strict=True):
                more = counts[a, level] - own
                up, down = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
                stay = (up <= 1) & (down <= 1)
                if stay.any():
                    stack.append((a, b, level + 1, guests[stay], up[stay], down[stay]))
            continue
        block = max(1, (1 << 20) // (high - low))
        for at in range(0, len(guests), block):
            some = slice(at, at + block)
            up = np.repeat(surplus[some, None], high - low, axis=1)
            down = np.repeat(deficit[some, None], high - low, axis=1)
            for k in range(level, _DEPTH):
                more = counts[None, low:high, k] - visitors.vector[guests[some], k][:, None]
                up += np.maximum(more, 0)
                down += np.maximum(-more, 0)
            i, j = np.nonzero((up <= 1) & (down <= 1))
            i, j = guests[some][i], order[low + j]
            near = _one_letter_apart(visitors, i, members, j)
            yield i[near], j[near]


def _node_sizes(words: DataFrame) -> DataFrame:
    """(node, size): the number of words below each node of the trie; a node is named by the counts that lead to it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.ascontiguousarray(_Words(batch.column("word")).vector.astype(np.uint8))
            for depth in range(_DEPTH + 1):
                if depth == 0:
                    nodes, sizes = [b""], [len(vectors)]
                else:
                    found, sizes = np.unique(np.ascontiguousarray(vectors[:, :depth]).view(f"V{depth}"), return_counts=True)
                    nodes = [x.tobytes() for x in found]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64())], ["node", "size"])

    return words.select("word").mapInArrow(count, "node binary, size long").groupBy("node").agg(F.sum("size").alias("size"))


def _trie_top(words: DataFrame, subtree_words: int) -> dict[bytes, list[int]]:
    """The nodes with more words than ``subtree_words``, each with the counts that its branches stand for."""
    sizes = stored(_node_sizes(words), "trie-nodes")
    large = sizes.where(F.col("size") > subtree_words).select(F.col("node").alias("parent"))
    branches = sizes.where("length(node) > 0").join(large, F.expr("substring(node, 1, length(node) - 1)") == F.col("parent"))
    top: dict[bytes, list[int]] = {}
    for row in branches.select("parent", "node").collect():
        top.setdefault(bytes(row["parent"]), []).append(row["node"][-1])
    return top


def _visits(vectors: np.ndarray, top: dict[bytes, list[int]]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """(subtree, words, at home): the subtrees below the top that words may have near ones in; each word is at home in one."""
    nothing = np.zeros(len(vectors), np.int16)
    stack = [(b"", np.arange(len(vectors)), nothing, nothing)]
    while stack:
        node, guests, surplus, deficit = stack.pop()
        if node not in top:
            yield node, guests, (surplus == 0) & (deficit == 0)
            continue
        own = vectors[guests, len(node)]
        for count in top[node]:
            more = count - own
            up, down = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            stay = (up <= 1) & (down <= 1)
            if stay.any():
                stack.append((node + bytes([count]), guests[stay], up[stay], down[stay]))


def _nearest_of(table: pa.Table) -> pa.Table:
    """(word, n_near, form, form_n): for the visitors of one subtree, their near words there and the most frequent of them."""
    table = table.combine_chunks()
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    home = np.flatnonzero(table.column("home").to_numpy(zero_copy_only=False))
    rank = np.empty(len(n), np.int64)  # more frequent words first, then in order of code points
    rank[pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()] = np.arange(len(n))
    by_rank = np.argsort(rank)
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n), np.int64)
    for visitor, member in near_pairs(_Words(words.take(pa.array(home))), _Words(words)):
        np.add.at(near, visitor, 1)
        np.minimum.at(best, visitor, rank[home[member]])
    some = np.flatnonzero(near)
    form = by_rank[best[some]]
    return pa.table([words.take(pa.array(some)), pa.array(near[some]), words.take(pa.array(form)), pa.array(n[form])], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each word of the table (word, n) that has near ones.

    ``form`` is the most frequent near word, of equally frequent ones the first in code-point order.
    """
    total = words.count()
    top = _trie_top(words, max(subtree_words, total // MOST_SUBTREES))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subtree, guests, home in _visits(_Words(batch.column("word")).vector, top):
                rows = batch.take(pa.array(guests))
                yield pa.RecordBatch.from_arrays([pa.array([subtree] * len(guests), pa.binary()), *rows.columns, pa.array(home)], ["subtree", "word", "n", "home"])

    visits = words.select("word", "n").mapInArrow(visit, "subtree binary, word string, n long, home boolean")
    found = visits.groupBy("subtree").applyInArrow(_nearest_of, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def group_variants(words: DataFrame, times: int = 10, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the table (word, n), whose words are distinct.

    ``form`` is the word that this one seems to be a variant of: its most frequent near word, if that
    occurs at least ``times`` as often (null if not).  ``root`` is where forms lead to in the end, the
    word itself if it has none.  An empty table gives an empty result.
    """
    words = stored(words, "words")
    is_form = F.col("form_n") >= times * F.col("n")
    linked = words.join(near_words(words, subtree_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    linked = stored(linked, "forms")
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(linked.agg(F.max("form_n")).first()[0] or 1, times)  # each form is that much more frequent
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with the words that they are variants of: see :func:`word_counts` and :func:`group_variants`."""
    return group_variants(word_counts(docs, text, least_letters, least_count))
