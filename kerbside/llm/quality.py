"""Quality selection by importance resampling over hashed n-grams.

Two generative models give the probability of a text's words and word pairs, hashed into
a fixed number of buckets: one of target text, one of all raw text.  A document's weight
is the ratio of its probabilities under the two, brought to one text length, so that long
documents have no advantage.  Adding Gumbel noise to the log weights and taking the
largest draws a sample without replacement by these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import stored
from kerbside.llm.words import SPACED, hashed_words, mix, slices

BUCKETS = 1 << 14
# weights are those of a text with so many words and pairs
TEXT_GRAMS = 1000
# a text of so few says half as much about its quality as a long one
SHORT_GRAMS = 20
TARGET_DOCUMENTS = 20_000


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and every pair of neighbouring words."""
    found = hashed_words(texts, SPACED)
    pair = np.flatnonzero(found.doc[1:] == found.doc[:-1])
    pairs = mix(found.hash[pair] * np.uint64(3) + found.hash[pair + 1])
    values = np.concatenate([found.hash, pairs])
    return np.concatenate([found.doc, found.doc[pair]]), (values >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(hashed_grams(part.column("text"))[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket.

    The target model is smoothed with the raw one, worth one count per bucket: a bucket
    that the small target sample hasn't seen is unlikely there, but not impossible.
    """
    raw_p = (raw + 1) / (raw + 1).sum()
    target_p = (target + raw_p * BUCKETS) / (target.sum() + BUCKETS)
    return np.log(target_p) - np.log(raw_p)


def log_weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """The log importance weight of each text; 0 without words."""
    row, bucket = hashed_grams(texts)
    return np.bincount(row, ratios[bucket], len(texts)) / (np.bincount(row, minlength=len(texts)) + SHORT_GRAMS) * TEXT_GRAMS


def gumbel_noise(seed: int) -> Column:
    """Noise that depends on the seed and doc_id alone; documents without an id have that of their text."""
    chance = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    return -F.log(-F.log((F.shiftrightunsigned(chance, 11) + F.lit(0.5)) / F.lit(2.0**53)))


def weighted(docs: DataFrame, ratios: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, log_weight, key) per document: its log importance weight, and the same with Gumbel noise."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                weights = log_weights(part.column("text"), ratios)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weights), pa.array(weights + part.column("noise").to_numpy())], ["doc_id", "log_weight", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", gumbel_noise(seed).alias("noise")).mapInArrow(weigh, f"doc_id {kind}, log_weight double, key double")


def top_threshold(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, found by counting ever finer ranges of keys instead of sorting."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        step = (high - low) / 4096
        if not step or low + step == low:
            return low
        cell = F.least(F.floor((F.col("key") - low) / step), F.lit(4095))
        counts = {r["cell"]: (r["count"], r["least"], r["most"]) for r in keys.where(F.col("key").between(low, high)).groupBy(cell.alias("cell")).agg(F.count("*").alias("count"), F.min("key").alias("least"), F.max("key").alias("most")).collect()}
        for place in sorted(counts, reverse=True):
            count, least, most = counts[place]
            if k <= count:
                break
            k -= count
        if k == count or least == most:
            return least
        low, high = least, most


def importance_sample(docs: DataFrame, target: DataFrame, keep: int, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, key) of ``keep`` documents (doc_id, text) drawn by Gumbel top-k, best keys highest.

    ``target`` (text) shows what is wanted; raw counts come from all documents.  A null,
    empty or blank text has the log weight 0.  Documents with the same key as the last
    one drawn (repeated rows) come too.  With ``keep`` 0 or no documents the result is empty.
    """
    _, keys, least = _draw(docs, target, keep, seed)
    return keys.where(F.col("key") >= least)


def _draw(docs: DataFrame, target: DataFrame, keep: int, seed: int) -> tuple[np.ndarray, DataFrame, float]:
    """The log ratios, the keys of all documents, and the least key that is drawn."""
    ratios = log_ratios(gram_counts(target), gram_counts(docs))
    keys = stored(weighted(docs, ratios, seed), "weights")
    return ratios, keys, float("inf") if keep < 1 or keys.isEmpty() else top_threshold(keys, keep)


def sampled_rows(docs: DataFrame, target: DataFrame, keep: int, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that ``importance_sample`` draws, with all their columns.

    Each row is weighed again instead of looked up by its id, so ids may be null or repeated.
    """
    ratios, _, least = _draw(docs, target, keep, seed)
    added = "noise".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other column's name

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                noise = part.column(part.num_columns - 1).to_numpy()
                drawn = log_weights(part.column("text"), ratios) + noise >= least
                yield part.select(list(range(part.num_columns - 1))).filter(pa.array(drawn))

    return docs.select("*", gumbel_noise(seed).alias(added)).mapInArrow(choose, docs.schema)


def good_examples(docs: DataFrame, labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Texts of documents labelled as good: all, or about ``most`` chosen by a hash of their ids."""
    good = labels.where("quality = 1").select("doc_id")
    total = good.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(total, 1)))
    return docs.select("doc_id", "text").join(F.broadcast(good.where(share)), "doc_id", "left_semi").select("text")


def number_of_good(docs: DataFrame, labels: DataFrame) -> int:
    """How many of ``docs`` are good, by the share of good ones among those with a label; all if none has one."""
    good = F.avg((F.col("quality") == 1).cast("double"))
    share = labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi").agg(good).first()[0]
    return round(docs.count() * (1.0 if share is None else share))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sample of ``docs`` that is like its documents labelled as good, of the size that the labels suggest."""
    return importance_sample(docs, good_examples(docs, labels), number_of_good(docs, labels))


def good_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``good_documents`` with all the columns of ``docs``."""
    return sampled_rows(docs, good_examples(docs, labels), number_of_good(docs, labels))
