"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are alike to the extent that they share runs of letters in the same order,
gaps allowed but discounted, so an insult with letters put in, left out or set apart
still resembles the plain one.  Landmark words, taken from labelled texts, stand for the
kernel (Nyström): a sentence is described by how much its nearest word resembles each
landmark.  A linear machine learns from labelled sentences, and a document is as toxic
as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import stored
from kerbside.llm.words import ALPHANUMERIC, SPACED, byte_class, hashed_words, slices, text_bytes

LETTERS = 3  # length of the shared subsequences
GAP = 0.6  # what each letter that a subsequence spans costs
WIDTH = 18  # letters of a word that are looked at together; longer words are cut into overlapping parts
LEAST = 0.2  # weaker resemblance counts as none
SHARED = 0.5  # of a landmark's pairs of letters, so many must occur in a word that resembles it
LANDMARKS = 64
LABELLED_DOCUMENTS = 20_000
TRAINING_PARTS = 24  # tasks that read the labelled texts; their examples, a few numbers each, fit in one part

_SENTENCE_END = ~byte_class([(c, c) for c in b".!?\n"])
_KEPT = ALPHANUMERIC | ~SPACED
_START = 1  # stands before a word's first letter

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DECAY = np.triu(GAP ** (np.arange(64)[None, :] - np.arange(64)[:, None] - 1.0), 1).astype(np.float32)


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of rows of letters with each other; 0 pads them."""
    left, right = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    decay = np.ascontiguousarray(_DECAY[: len(right), : len(right)].T)
    total = np.zeros(right.shape[1], np.float32)
    ended = np.zeros((LETTERS - 1, *right.shape), np.float32)  # subsequences of each length that ended before, by their last letter on the right
    for letter in left:
        ending = ((right == letter) & (letter > 0)) * np.float32(GAP**2)
        same = ending
        for length in range(LETTERS - 1):
            longer = same * (decay @ ended[length])
            ended[length] = ended[length] * np.float32(GAP) + ending
            ending = longer
        total += ending.sum(axis=0)
    return total


def _letters(words: list[bytes], width: int = WIDTH) -> np.ndarray:
    rows = np.zeros((len(words), width), np.uint8)
    for row, word in zip(rows, words, strict=True):
        text = np.frombuffer(bytes([_START]) + word, np.uint8)[:width]
        row[: len(text)] = _LOWER[text]
    return rows


def _pairs(words: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, code) of all pairs of letters at most ``reach`` apart."""
    for gap in range(1, reach + 1):
        first, second = words[:, :-gap].astype(np.int64), words[:, gap:]
        row, at = np.nonzero(second)
        yield row, first[row, at] << 8 | second[row, at]


@dataclass
class Landmarks:
    letters: np.ndarray
    norm: np.ndarray
    column: np.ndarray  # of each pair of letters that is in a landmark; -1 for others
    pairs: np.ndarray  # how often each landmark has each

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        letters = _letters([w.encode() for w in words])
        letters = letters[:, : max(2, int((letters > 0).sum(axis=1).max(initial=1)))]
        ((row, code),) = _pairs(letters, 1)
        codes, number = np.unique(code, return_inverse=True)
        column = np.full(1 << 16, -1, np.int16)
        column[codes] = np.arange(len(codes))
        pairs = np.zeros((len(codes), len(words)), np.float32)
        np.add.at(pairs, (number, row), 1)
        return cls(letters, np.sqrt(_kernel(letters, letters)), column, pairs)

    def resemblance(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, normalised kernel) wherever it isn't negligible.

        A word can resemble a landmark only if it has enough of its pairs of letters in order, gaps allowed.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        enough = SHARED * self.pairs.sum(axis=0)
        for start in range(0, len(words), 1 << 13):
            some = words[start : start + (1 << 13)]
            has = np.zeros((len(some), len(self.pairs)), np.float32)
            for row, code in _pairs(some, 3):
                column = self.column[code]
                known = column >= 0
                has[row[known], column[known]] = 1
            word, mark = np.nonzero(has @ self.pairs >= enough)
            own, back = np.unique(word, return_inverse=True)
            value = _kernel(some[word], self.letters[mark]) / (np.sqrt(_kernel(some[own], some[own]))[back] * self.norm[mark])
            keep = value >= LEAST
            found.append((word[keep] + start, mark[keep], value[keep]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _overlapping_parts(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters, word, place in ``text``) of each part of the words from ``start`` to ``end``, at most ``WIDTH`` letters long."""
    step = WIDTH // 2
    pieces = 1 + np.maximum(0, -(-(end - start - WIDTH + 1) // step))
    word = np.repeat(np.arange(len(start)), pieces)
    turn = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = start[word] + turn * step - 1
    at = begin[:, None] + np.arange(WIDTH)
    inside = (at >= start[word][:, None]) & (at < end[word][:, None])
    letters = np.where(inside, _LOWER[text[np.clip(at, 0, max(0, len(text) - 1))]] if len(text) else 0, 0).astype(np.uint8)
    letters[turn == 0, 0] = _START
    return letters, word, begin


def _word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words' letters, index of each occurrence, its sentence, document of each sentence).

    Only letters and digits count; three and more single characters in a row in one document are one word.
    """
    raw, offsets = text_bytes(texts)
    ends = _SENTENCE_END[raw]
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    sentence_of = np.concatenate([[0], np.cumsum(ends)])
    kept = np.flatnonzero(_KEPT[raw])
    moved = np.searchsorted(kept, offsets).astype(np.int32)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(moved), pa.py_buffer(raw[kept]))
    found = hashed_words(plain, SPACED)
    sentence = sentence_of[kept[found.start]] if len(found.start) else np.zeros(0, np.int64)
    _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
    letters, word, _ = _overlapping_parts(found.bytes, found.start[first], found.end[first])

    # occurrences of distinct words, then of their further pieces
    order = np.argsort(which, kind="stable")
    many = np.bincount(which, minlength=len(first))
    starts = np.cumsum(many) - many
    reps = many[word]
    spot = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps) + np.repeat(starts[word], reps)
    part, where = np.repeat(np.arange(len(word)), reps), sentence[order[spot]]

    # neighbouring single characters of one document, joined
    single = np.flatnonzero(found.end - found.start == 1)
    begins = np.flatnonzero((np.diff(single, prepend=-2) != 1) | (np.diff(found.doc[single], prepend=-1) != 0))
    stops = np.append(begins[1:], len(single))
    long = stops - begins >= 3
    if long.any():
        extra, run, begin = _overlapping_parts(found.bytes[found.start[single]], begins[long], stops[long])
        part = np.concatenate([part, len(letters) + np.arange(len(extra))])
        where = np.concatenate([where, sentence[single[np.maximum(begin, begins[long][run])]]])
        letters = np.concatenate([letters, extra])
    return letters, part, where, np.searchsorted(offsets, np.flatnonzero(ends), "right") - 1


def sentence_features(texts: pa.Array, landmarks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """(document, features) of every sentence in which a word resembles a landmark."""
    letters, part, sentence, doc = _word_parts(texts)
    word, mark, value = landmarks.resemblance(letters)
    order = np.argsort(part, kind="stable")
    times = np.bincount(part, minlength=len(letters))
    starts = np.cumsum(times) - times
    reps = times[word]
    spot = order[np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps) + np.repeat(starts[word], reps)]
    some, row = np.unique(sentence[spot], return_inverse=True)
    features = np.zeros((len(some), len(landmarks.norm)), np.float32)
    np.maximum.at(features, (row, np.repeat(mark, reps)), np.repeat(value, reps))
    return doc[some], features


def choose_landmarks(labelled: DataFrame, most: int = LANDMARKS) -> list[str]:
    """Words that tell toxic texts from others (text, toxic), no two of them much alike, and each short enough to be kept whole."""
    plain = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}\p{N}\s]", ""))
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word")).where((F.length("word") >= 4) & (F.octet_length("word") < WIDTH))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    sizes = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    told = F.log((F.col("t") + 0.5) * ((sizes["c"] or 0) + 1.0) / ((F.col("c") + 0.5) * ((sizes["t"] or 0) + 1.0)))
    ranked = words.groupBy("word").agg(toxic.alias("t"), clean.alias("c")).where("t >= 3").withColumn("told", told * F.sqrt("t")).where("told > 2")
    chosen: list[str] = []
    for row in ranked.orderBy(F.desc("told"), "word").limit(20 * most).collect():
        if len(chosen) < most:
            one = Landmarks.of([row["word"]])
            if not chosen or Landmarks.of(chosen).resemblance(np.pad(one.letters, ((0, 0), (0, WIDTH - one.letters.shape[1]))))[2].max(initial=0) < 0.8:
                chosen.append(row["word"])
    return chosen


@dataclass
class ToxicityModel:
    """A sentence's margin is its features times ``weights`` plus ``bias``; ``slope`` and ``shift`` turn margins into probabilities."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc, features = sentence_features(texts, self.landmarks)
        margin = np.full(len(texts), self.bias)
        np.maximum.at(margin, doc, features @ self.weights + self.bias)
        return 1 / (1 + np.exp(-(self.slope * margin + self.shift)))


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from labelled documents (text, toxic 0 or 1); each gives its most suspicious sentence as an example.

    Which one that is depends on what was learned, so both steps alternate a few times.
    Without toxic documents, or without any word that tells them, nothing scores over the share of toxic ones.
    """
    words = choose_landmarks(labelled)
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not words or toxic == total:
        share = (toxic + 0.5) / (total + 1.0)
        return ToxicityModel(Landmarks.of(["none"]), np.zeros(1), 0.0, 1.0, float(np.log(share / (1 - share))))
    landmarks = Landmarks.of(words)
    value = np.eye(len(words))
    a, b, near = landmarks.resemblance(np.pad(landmarks.letters, ((0, 0), (0, WIDTH - landmarks.letters.shape[1]))))
    value[a, b] = near
    scale, axes = np.linalg.eigh((value + value.T) / 2)
    whiten = axes / np.sqrt(np.maximum(scale, 0.05)) @ axes.T

    # a toxic document weighs more than another one, as there are fewer
    weight = F.when(F.col("label") == 1, float(np.sqrt((total - toxic) / toxic))).otherwise(1.0)

    def examples(weights: np.ndarray | None) -> DataFrame:
        """The sentence of each document with the largest margin, at first the one most like any landmarks."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    doc, features = sentence_features(part.column("text"), landmarks)
                    worst = np.zeros((len(part), len(words)), np.float32)
                    order = np.argsort((features**2).sum(axis=1) if weights is None else features @ weights, kind="stable")
                    worst[doc[order]] = features[order]
                    rows = pa.array(list((worst @ whiten).astype(float)), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([part.column("label"), rows], ["label", "row"])

        rows = labelled.select("text", F.col("toxic").cast("double").alias("label")).mapInArrow(run, "label double, row array<double>")
        return rows.repartition(1).select("label", array_to_vector("row").alias("features"), weight.alias("weight")).cache()

    weights = None
    for _ in range(3):
        rows = examples(weights)
        machine = LinearSVC(labelCol="label", weightCol="weight", regParam=0.001, maxIter=40, standardization=False).fit(rows)
        weights = whiten @ machine.coefficients.toArray()
        rows.unpersist()
    rows = examples(weights)
    margins = machine.transform(rows).select("label", "weight", F.col("rawPrediction").alias("margin"))
    level = LogisticRegression(labelCol="label", weightCol="weight", featuresCol="margin", regParam=0.001, maxIter=40).fit(margins)
    rows.unpersist()
    slope = float(level.coefficients[1] - level.coefficients[0])
    return ToxicityModel(landmarks, weights, float(machine.intercept), slope, float(level.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """(text, toxic) of the labelled documents: all, or about ``most`` chosen by a hash of their ids.

    So few ids are sent to every task, and the texts found are stored: training reads them often.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").repartition(TRAINING_PARTS), "labelled")


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document (doc_id, text): 0 to 1, higher where it is more likely toxic.

    Null and empty texts get the score of a text without any suspicious word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that aren't more likely toxic than not, with all their columns, in one pass and without a shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.scores(part.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def with_predictions(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
