"""Benchmark decontamination: find test phrases in training texts with an FM-index per shard.

A phrase is ten consecutive words of a benchmark item, or the whole item if it is
shorter.  Each task cuts its documents into shards of a few MB and indexes the words of
a shard that occur in the benchmark; a run of such words shorter than every phrase can't
hold one and is left out, which changes no result.  Backward search then finds all
phrases at once and the words inside any occurrence are merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbside.llm.fm_index import FMIndex
from kerbside.llm.words import ALPHANUMERIC, hashed_words, slices

PHRASE_WORDS = 10
SHARD_BYTES = 4 << 20  # text under one index
SPANS = "array<struct<first: int, end: int>>"


@dataclass
class Phrases:
    """Distinct phrases of some benchmark items, as numbers of their words in ``vocabulary`` (from 1)."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(item_ids: list, texts: list[str | None]) -> Phrases:
    found = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, number = np.unique(found.hash, return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(found.counts())]) if len(texts) else np.zeros(1, int)
    holders: dict[tuple, set[str]] = {}
    for item, low, high in zip(item_ids, ends[:-1], ends[1:], strict=True):
        words = (number[low:high] + 1).tolist()
        for at in range(min(1, len(words)) and max(1, len(words) - PHRASE_WORDS + 1)):
            holders.setdefault(tuple(words[at : at + PHRASE_WORDS]), set()).update([] if item is None else [str(item)])
    rows = np.zeros((len(holders), PHRASE_WORDS), np.int64)
    for row, phrase in zip(rows, holders, strict=True):
        row[PHRASE_WORDS - len(phrase) :] = phrase
    return Phrases(vocabulary, rows, np.array([len(p) for p in holders], np.int64), [sorted(x) for x in holders.values()])


def find_phrases(texts: pa.Array, phrases: Phrases, hit: list | None = None) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """(word counts, merged hit spans in words, items found) of each text; ``hit`` holds spans known before."""
    found = hashed_words(texts, ALPHANUMERIC)
    counts = found.counts()
    begins = np.concatenate([[0], np.cumsum(counts)])
    marks = np.zeros(len(found.hash) + 1, np.int64)
    for doc, spans in enumerate(hit or []):
        for span in spans or []:
            marks[begins[doc] + span["first"]] += 1
            marks[begins[doc] + span["end"]] -= 1
    items: list[set[str]] = [set() for _ in counts]

    if len(phrases.lengths) and len(found.hash):
        at = np.minimum(np.searchsorted(phrases.vocabulary, found.hash), len(phrases.vocabulary) - 1)
        number = np.where(phrases.vocabulary[at] == found.hash, at + 1, 0)
        cut = np.ones(len(number) + 1, bool)  # a run begins where a document does or the word before isn't known
        cut[1:-1] = (found.doc[1:] != found.doc[:-1]) | ((number[1:] > 0) != (number[:-1] > 0))
        edges = np.flatnonzero(cut)
        low, length = edges[:-1], np.diff(edges)
        keep = (number[low] > 0) & (length >= phrases.lengths.min())
        low, length = low[keep], length[keep]
        if len(low):
            ends = np.cumsum(length + 1)
            word = np.arange(ends[-1]) - np.repeat(ends - length - 1, length + 1) + np.repeat(low, length + 1)
            symbols = number[np.minimum(word, len(number) - 1)]
            symbols[ends - 1] = 0
            index = FMIndex(symbols)
            first, last = index.search(phrases.words, phrases.lengths)
            times = last - first
            which = np.repeat(np.arange(len(times)), times)
            rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
            place = word[index.locate(rows)]
            np.add.at(marks, place, 1)
            np.add.at(marks, place + phrases.lengths[which], -1)
            for doc, phrase in set(zip(found.doc[place].tolist(), which.tolist(), strict=True)):
                items[doc].update(phrases.items[phrase])

    inside = np.cumsum(marks[:-1]) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (found.doc[1:] != found.doc[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (found.doc[1:] != found.doc[:-1])
    spans: list[list[tuple[int, int]]] = [[] for _ in counts]
    for a, b in zip(np.flatnonzero(first).tolist(), np.flatnonzero(last).tolist(), strict=True):
        doc = found.doc[a]
        spans[doc].append((a - int(begins[doc]), b + 1 - int(begins[doc])))
    return counts, spans, items


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """(row, text, n_words, spans, items) for every row of ``docs``.

    ``row`` is a struct of the other columns, so none can clash.  ``spans`` are the
    merged word ranges (first, end) inside any occurrence of a phrase of ``benchmark``
    (item_id, text), ``items`` the ids of the items with such a phrase, as text.  Words
    are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Null and
    empty texts have none.  A null item_id marks words, but isn't listed.

    The benchmark goes to the tasks in blocks of about ``block_bytes`` of text; each
    block is one more pass over the documents in the same stage.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    found = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.lit(0).alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SHARD_BYTES):
                    counts, spans, items = find_phrases(part.column("text"), shared.value, part.column("spans").to_pylist())
                    every = [sorted(new | set(old)) for new, old in zip(items, part.column("items").to_pylist(), strict=True)]
                    pairs = [[{"first": a, "end": b} for a, b in s] for s in spans]
                    columns = [pa.array(counts, pa.int32()), pa.array(pairs, part.column("spans").type), pa.array(every, part.column("items").type)]
                    yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), *columns], part.schema.names)

        found = found.mapInArrow(search, found.schema)
    return found


@F.arrow_udf(StringType())
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their spans of words; what stood between the words of a span goes with them."""
    out = text.to_pylist()
    for i, ranges in enumerate(spans.to_pylist()):
        if ranges:
            found = hashed_words(text.slice(i, 1), ALPHANUMERIC)
            raw, at, kept = found.bytes.tobytes(), 0, []
            for span in ranges:
                kept.append(raw[at : found.start[span["first"]]])
                at = found.end[span["end"] - 1]
            out[i] = b"".join([*kept, raw[at:]]).decode()
    return pa.array(out, pa.string())


def words_in(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its words, those inside benchmark passages, and the items these are from."""
    hit = words_in("spans")
    return benchmark_spans(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
