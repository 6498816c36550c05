"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of five words is hashed once; the hash's top bits choose one of ``BINS``
bins and each bin keeps its smallest hash.  An empty bin copies the first filled bin in
a probing order of its own (optimal densification), so short texts compare like long
ones.  Of each bin only ``BITS`` bits are stored; ``likeness`` corrects for the bins
that agree in those bits by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kerbside.llm.words import SPACED, hashed_words, mix, shingles, slices

BINS, BITS = 512, 4
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)

_OWN = mix(np.arange(BINS, dtype=np.uint64) + np.uint64(1 << 32))

# PROBES[t, i] is the t-th bin that the empty bin i looks into: a permutation per bin
PROBES = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=0)


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(BITS-bit values per row and bin, whether the row has any word)."""
    doc, value = shingles(hashed_words(texts, SPACED))
    none = np.uint64(2**64 - 1)
    least = np.full(len(texts) * BINS, none, np.uint64)
    np.minimum.at(least, doc * BINS + (value >> _BIN_SHIFT).astype(np.int64), value)
    filled = least != none
    some = filled.reshape(-1, BINS).any(axis=1)
    empty = np.flatnonzero(~filled & np.repeat(some, BINS))
    row, own = empty - empty % BINS, empty % BINS
    for probe in PROBES:
        if not len(empty):
            break
        donor = row + probe[own]
        found = filled[donor]
        least[empty[found]] = least[donor[found]]
        empty, row, own = empty[~found], row[~found], own[~found]
    kept = mix(least.reshape(-1, BINS) ^ _OWN)
    return (kept & np.uint64(2**BITS - 1)).astype(np.uint8).reshape(-1, BINS), some


def packed_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, some = signatures(texts)
    return values[:, 0::2] << BITS | values[:, 1::2], some


def encoded(packed: np.ndarray, some: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(row.tobytes()).decode() if s else "" for row, s in zip(packed, some, strict=True)], pa.string())


def decoded(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = prints.to_pylist()
    none = bytes(BINS * BITS // 8)
    return np.frombuffer(b"".join(base64.b64decode(t) if t else none for t in texts), np.uint8).reshape(len(texts), -1), np.array([bool(t) for t in texts])


def estimate(left: np.ndarray, left_some: np.ndarray, right: np.ndarray, right_some: np.ndarray) -> np.ndarray:
    """Jaccard similarity by the share of equal bins, less those equal by chance."""
    differ = left ^ right
    same = (differ < 1 << BITS).sum(axis=1) + (differ & 2**BITS - 1 == 0).sum(axis=1)
    chance = 2.0**-BITS
    near = np.maximum(0, (same / BINS - chance) / (1 - chance))
    return np.where(left_some & right_some, near, (left_some == right_some).astype(float))


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The packed fingerprint of each text in base64; texts without a word, null and empty ones too, have ''.

    Texts with the same set of shingles, letter case of A-Z aside, have the same fingerprint.
    """
    parts = slices(pa.RecordBatch.from_arrays([text], ["text"]), "text", 2 << 20)
    return pa.concat_arrays([encoded(*packed_signatures(part.column(0))) for part in parts] or [pa.array([], pa.string())])


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity (0 to 1) of two fingerprints; two empty ones are alike, one is like nothing."""
    return pa.array(estimate(*decoded(left), *decoded(right)))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each document (doc_id, text), its edited version (edited) and its successor (next_text).

    Returns how alike the document is to both by their fingerprints.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                own, edited, following = (packed_signatures(part.column(c)) for c in ("text", "edited", "next_text"))
                near = [pa.array(estimate(*own, *other)) for other in (edited, following)]
                kept = [part.column(c) for c in ("doc_id", "n_chars", "edited_sha256")]
                yield pa.RecordBatch.from_arrays([*kept, encoded(*own), encoded(*edited), *near], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [column.split()[0] for column in schema.split(", ")]
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    sha = F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256")
    return docs.select("doc_id", chars, sha, "text", "edited", "next_text").mapInArrow(run, schema)
