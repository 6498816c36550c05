"""Packing tokenized documents into training sequences of one length with little padding.

Documents are tokenized once and cut into pieces of at most one sequence.  The packing
itself needs only the histogram of piece lengths: going from the longest length to the
shortest, all pieces of a length join the packs with the most room at once
(shortest-pack-first).  The result is a short list of packing patterns with counts.  The
n-th piece of a length then finds its place in the n-th slot that the patterns have for
that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from kerbside.llm.components import stored
from kerbside.llm.words import slices

END_OF_DOCUMENT = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# how the vocabulary's texts are cut before byte pairs are merged
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# longer runs of white space are too much for the fast tokenizer's pattern
LONG_SPACES = 100_000


@cache
def vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file.  Gives the ids of the same vocabulary in its JSON form, several times faster."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@cache
def patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary from the JSON file beside its rank file: slower, but good for any text."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The ids of a whole text."""
    if len(text) > LONG_SPACES and re.search(rf"\s{{{LONG_SPACES}}}", text):
        return np.array(patient_tokenizer(ranks).encode(text, add_special_tokens=False).ids, np.uint32)
    return vocabulary(ranks).encode_to_numpy(text, allowed_special="all")


def tokenized_pieces(docs: DataFrame, ranks: str, most: int) -> DataFrame:
    """Pieces of at most ``most`` ids of every document (doc_id, text), each document ended by id 0.

    (doc_id, start, length, ids, ids_crc32, doc_tokens); ``ids`` are little-endian unsigned
    32-bit numbers.  A null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                out: list[tuple] = []
                for doc, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(token_ids(text or "", ranks), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), most):
                        piece = ids[start : start + most].tobytes()
                        out.append((doc, start, len(piece) // 4, piece, zlib.crc32(piece), len(ids)))
                doc, *columns = zip(*out, strict=True)
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc)), *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long")


def pack_histogram(counts: dict[int, int], most: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns (how many packs, lengths in each) that hold ``counts`` pieces of each length."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        grown: list[tuple[int, tuple[int, ...], int]] = []
        for room in sorted((r for r in packs if r >= length), reverse=True):
            for pattern in list(packs[room]):
                if left:
                    fit = min(room // length, -(-left // packs[room][pattern]))  # several in each, if there are enough
                    taken = min(packs[room][pattern], left // fit)
                    packs[room][pattern] -= taken
                    if not packs[room][pattern]:
                        del packs[room][pattern]
                    grown.append((room - fit * length, pattern + (length,) * fit, taken))
                    left -= taken * fit
        each = most // length
        for size, number in ((each, left // each), (left % each, 1)):
            if size and number:
                grown.append((most - size * length, (length,) * size, number))
        for room, pattern, number in grown:
            packs[room][pattern] = packs[room].get(pattern, 0) + number
    return [(number, pattern) for by_pattern in packs.values() for pattern, number in by_pattern.items()]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from rank ``first`` on into packs ``sequence`` and following, at ``offset``."""
    rows, taken, sequence = [], defaultdict(int), 0
    for number, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def ranked_by_length(pieces: DataFrame, group_rows: int = 200_000) -> DataFrame:
    """Add ``rank``, the number of each piece among those of its length (from 0).

    Pieces are numbered in small hashed groups first, then shifted by the sizes of the
    groups before, so a length that most pieces have isn't sorted in one task.
    """
    groups = 1 + pieces.count() // group_rows
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "start")
    sizes = dealt.groupBy("length", "deal").count()
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    numbered = dealt.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(shifts, ["length", "deal"]).withColumn("rank", F.col("shift") + F.col("nth")).drop("deal", "nth", "shift")


def pack_documents(docs: DataFrame, ranks: str, most: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``most`` ids.

    One row per piece: doc_id, start and length of the piece in its document's ids, the
    checksum of its ids, doc_tokens, and its place: sequence_id and offset; also the ids
    if ``with_ids``, as ``sequences`` needs them.
    Every id lies in one piece, and a sequence's pieces follow each other without a gap.
    An empty table gives an empty result; repeated rows are packed as often as they come.
    Texts of any length are tokenized whole, long white space included.
    ``ranks`` is the path of the vocabulary's rank file on every executor; its JSON form lies beside it.
    """
    pieces = stored(tokenized_pieces(docs, ranks, most), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = slots(pack_histogram(histogram, most))
    key = place["length"] << 44 | place["first"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, length << 44 | rank, "right") - 1
            columns = [batch.column(n) for n in names] + [pa.array(place["sequence"][at] + rank - place["first"][at]), pa.array(place["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kept = pieces if with_ids else pieces.drop("ids")
    names = kept.columns
    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked_by_length(kept).mapInArrow(settle, schema)


def sequences(packed: DataFrame, most: int = 1024) -> DataFrame:
    """(sequence_id, ids): the packed pieces joined and padded with id 0 to ``most`` little-endian 32-bit ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.rpad(joined, 4 * most, F.lit(b"\x00")).alias("ids"))
