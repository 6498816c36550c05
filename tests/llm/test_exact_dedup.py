import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import exact_dedup


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("owned, most_marks", [(1 << 22, 1 << 21), (64, 8)])
def test_duplicates_equal_brute_force(spark, owned, most_marks):
    """Made-up texts: one fills a third of the rows; others are copies, alike or unusual; keys repeat or are null."""
    rng = random.Random(5)
    texts = [None, "", "", " ", "Same", "same", "SAME ", "É", "é", "x" * 3_000_000, "X" * 3_000_000]
    texts += ["hot text " * 20] * 300 + [f"text {rng.randrange(400)} é" for _ in range(600)]
    rng.shuffle(texts)
    rows = [(None if i % 97 == 0 else i if i % 50 else 50, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, chunk int").repartition(7)
    got = exact_dedup.exact_duplicates(docs, owned=owned, most_marks=most_marks).collect()

    ids, size = {}, Counter()
    for doc_id, text, *_ in rows:
        ids.setdefault(normal(text), []).append(doc_id)
        size[normal(text)] += 1
    expected = Counter()
    for doc_id, text, *_ in rows:
        keep = max((i for i in ids[normal(text)] if i is not None), default=None)
        expected[doc_id, keep, size[normal(text)], hashlib.sha256(normal(text).encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(ids) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_code_round_trip():
    rng = np.random.default_rng(1)
    for values in ([0], [5], [0, 0, 1], [7] * 9, rng.integers(0, 1 << 40, 1000), rng.integers(0, 50, 1000), [0, (1 << 62) - 1]):
        values = np.sort(np.array(values, np.int64))
        width, high, low = exact_dedup.encode(values)
        assert exact_dedup.decode(len(values), width, high, low).tolist() == values.tolist()
    values = np.sort(rng.integers(0, 1 << 30, 10_000))
    assert sum(map(len, exact_dedup.encode(values)[1:])) < 10_000 * 20 / 8


def test_no_documents(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
