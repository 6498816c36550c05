"""Exact duplicates by an exchange of Golomb-coded fingerprints.

1. The texts are stored in chunks, each in the order of its fingerprints (the first bytes of
   their SHA-256).  A text's slot is the place of its fingerprint in the chunk.
2. Each chunk sends its distinct fingerprints, cut to the bits that tell so many texts
   apart, to the owners of their ranges: sorted, as Golomb-Rice coded differences.
3. An owner finds those that more than one chunk has sent, and answers with bitmaps over
   the chunks' slots.
4. The marked texts are suspects, as are those that share a fingerprint within their chunk.
   Only they are shuffled, and grouped by their bytes.  Copies in one task become one row
   before that, so a text that fills a third of the table is no burden.

The bitmaps are sent to all tasks for a bounded part of the chunks at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import stored
from kerbside.llm.words import slices

# Bits beyond those that number all texts: about one text in 2 ** SPARE_BITS is a suspect by chance.
SPARE_BITS = 7
OWNED_FINGERPRINTS = 1 << 22
# Each mark is a bitmap of 64 slots with its address: 20 bytes.
BROADCAST_MARKS = 1 << 21
_FINGERPRINT_BITS = 63


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of sorted non-negative numbers: the width of the low parts, the high parts in unary, the low parts."""
    steps = np.diff(values, prepend=0)
    width = max(int(steps.mean()).bit_length() - 1, 0)
    unary = np.zeros(int((steps >> width).sum()) + len(steps), bool)
    unary[np.cumsum((steps >> width) + 1) - 1] = True
    low = (steps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(low.astype(bool)).tobytes()


def decode(count: int, width: int, high: bytes, low: bytes) -> np.ndarray:
    """The numbers that :func:`encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:count]
    steps = (np.diff(ends, prepend=-1) - 1) << width
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=count * width).reshape(count, width)
    return np.cumsum(steps + (bits.astype(np.int64) << np.arange(width)).sum(axis=1))


def chunked_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every row's normalised text and digest with its address: chunk, slot and number; ``twin`` if its slot holds several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                texts = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
                digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
                prints = np.frombuffer(b"".join(digests), ">u8")[::4].astype(np.uint64) >> np.uint64(1)
                order = np.argsort(prints, kind="stable")
                _, slot, held = np.unique(prints[order], return_inverse=True, return_counts=True)
                columns = [
                    pa.array(np.full(len(order), chunk)),
                    pa.array(slot.astype(np.int32)),
                    pa.array(np.arange(len(order), dtype=np.int32)),
                    pa.array(held[slot] > 1),
                    pa.array(prints[order].astype(np.int64)),
                    pa.array(digests, pa.binary()).take(order),
                    part.column("id").take(order),
                    texts.take(order),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "slot", "number", "twin", "print", "digest", "id", "text"])
                chunk += 1

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"chunk long, slot int, number int, twin boolean, print long, digest binary, id {kind}, text string")


def _messages(texts: DataFrame, bits: int, owner_bits: int) -> DataFrame:
    """(owner, chunk, first, count, width, high, low): the coded fingerprints of each chunk, from slot ``first`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, slot, prints = (batch.column(c).to_numpy() for c in ("chunk", "slot", "print"))
            owner = prints >> (_FINGERPRINT_BITS - owner_bits)
            new = np.ones(len(chunk), bool)
            new[1:] = (chunk[1:] != chunk[:-1]) | (slot[1:] != slot[:-1])
            chunk, slot, prints, owner = chunk[new], slot[new], prints[new], owner[new]
            cuts = 1 + np.flatnonzero((chunk[1:] != chunk[:-1]) | (owner[1:] != owner[:-1]))
            rows = []
            for a, b in zip([0, *cuts], [*cuts, len(chunk)], strict=True):
                if b > a:
                    within = prints[a:b] - (owner[a] << (_FINGERPRINT_BITS - owner_bits))
                    rows.append((owner[a], chunk[a], slot[a], b - a, *encode(within >> (_FINGERPRINT_BITS - bits))))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["owner", "chunk", "first", "count", "width", "high", "low"])

    return texts.select("chunk", "slot", "print").mapInArrow(run, "owner long, chunk long, first int, count int, width int, high binary, low binary")


def _answers(table: pa.Table) -> pa.Table:
    """(chunk, word, bits): for one owner, bitmaps of the slots whose fingerprints came more than once."""
    columns = [table.column(c).to_pylist() for c in ("chunk", "first", "count", "width", "high", "low")]
    values = np.concatenate([decode(*code) for _, _, *code in zip(*columns, strict=True)])
    counts = table.column("count").to_numpy()
    chunk = np.repeat(table.column("chunk").to_numpy(), counts)
    slot = np.repeat(table.column("first").to_numpy() - (np.cumsum(counts) - counts), counts) + np.arange(len(values))
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again = np.zeros(len(values), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    chunk, slot = chunk[again], slot[again]
    order = np.lexsort((slot, chunk))
    chunk, word, bit = chunk[order], slot[order] >> 6, np.uint64(1) << (slot[order] & 63).astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], (chunk[1:] != chunk[:-1]) | (word[1:] != word[:-1])])[: len(chunk)])
    bits = np.bitwise_or.reduceat(bit, first) if len(first) else bit
    return pa.table([chunk[first], word[first].astype(np.int32), bits.view(np.int64)], ["chunk", "word", "bits"])


def duplicate_marks(texts: DataFrame, total: int, owned: int = OWNED_FINGERPRINTS) -> DataFrame:
    """(chunk, word, bits): bit b of a word marks slot 64 * word + b, if another chunk seems to hold its text too."""
    owner_bits = (total // owned).bit_length()
    bits = min(_FINGERPRINT_BITS, max(total.bit_length(), owner_bits) + SPARE_BITS)
    answers = _messages(texts, bits, owner_bits).groupBy("owner").applyInArrow(_answers, "chunk long, word int, bits long")
    return answers.groupBy("chunk", "word").agg(F.bit_or("bits").alias("bits"))


def _suspects(texts: DataFrame, marks: DataFrame, most_marks: int) -> DataFrame:
    """The rows whose text may occur twice.  Each part of the chunks is read with no more marks than tasks can hold."""
    parts = 1 + marks.count() // most_marks
    bounds = sorted(set(marks.approxQuantile("chunk", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    found = []
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("chunk") >= int(low)
        if high is not None:
            inside &= F.col("chunk") < int(high)
        marked = texts.where(inside).withColumn("word", F.expr("slot div 64").cast("int")).join(F.broadcast(marks.where(inside)), ["chunk", "word"], "left")
        some = marked.where("twin or bit_get(bits, slot % 64) = 1").select("id", "chunk", "number", "digest", "text")
        found.append(stored(some, "suspects") if bounds else some)
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owned: int = OWNED_FINGERPRINTS, most_marks: int = BROADCAST_MARKS
) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are the same bytes once A-Z are in lower case; null counts as empty, and
    all empty texts are equal.  Of equal texts one row is kept, that with the largest key; a null
    key is less than all others, and of rows with one key any one is kept.  ``keep_id`` is the kept
    row's key, ``text_sha256`` the digest of the lower-case text.  Other columns aren't read.
    """
    texts = stored(chunked_texts(docs, key, text), "texts")
    total = texts.count()
    marks = stored(duplicate_marks(texts, total, owned), "marks")
    alike = _suspects(texts, marks, most_marks).groupBy("digest", "text").agg(F.max(F.struct("id", "chunk", "number")).alias("keep"), F.count("*").alias("group_size"))
    clash = F.raise_error(F.lit("two different texts have one SHA-256 digest"))
    groups = alike.groupBy("digest").agg(F.max("keep").alias("keep"), F.when(F.count("*") > 1, clash.cast("long")).otherwise(F.max("group_size")).alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "groups")

    # At most 1000 groups can hold more than a thousandth of all rows each; they are known to all tasks.
    large = F.col("group_size") * 1000 > total
    rows = texts.select("id", "chunk", "number", "digest")
    in_large = rows.join(F.broadcast(groups.where(large)), "digest")
    others = rows.join(F.broadcast(groups.where(large)), "digest", "left_anti").join(groups.where(~large), "digest", "left")
    own = F.struct("id", "chunk", "number")
    return in_large.unionByName(others).select(
        F.col("id").alias(key),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("keep").isNull() | F.col("keep").eqNullSafe(own)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
