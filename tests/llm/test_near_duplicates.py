import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import fingerprints, jaccard_join
from kerbside.llm.components import components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and top(a) != top(b):
            root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("group_tokens", [300, 1 << 19])
def test_groups_equal_brute_force(odd_documents, monkeypatch, group_tokens):
    monkeypatch.setattr(jaccard_join.links, "__defaults__", (group_tokens,))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(odd_documents).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in odd_documents.collect()])


def test_frequent_shingles_are_dealt_out(odd_documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REPORTED", 2)
    monkeypatch.setattr(jaccard_join, "FREQUENT_HOLDERS", 2)
    found = jaccard_join.document_sets(odd_documents, "doc_id", "text")
    assert len(jaccard_join.frequent_shingles(found)) > 0
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(odd_documents).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in odd_documents.collect()])


def test_many_parts_lose_no_link(spark, monkeypatch):
    """Made-up texts, some with words of another one replaced: pairs lie on both sides of the threshold."""
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 20)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(0, 300, 3):
        words = [f"w{x}" for x in rng.integers(0, 1000, rng.integers(1, 150))]
        near, short = list(words), words[: max(1, round(len(words) * rng.uniform(0.7, 0.85)))]
        for at in rng.integers(0, len(words), rng.integers(0, 5)):
            near[at] = "other"
        rows += [(i, " ".join(words)), (i + 1, " ".join(near)), (i + 2, " ".join(short))]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows)


def test_more_parts_send_no_more_bytes(spark):
    """Made-up texts without near-duplicates: what is sent of them doesn't depend on the number of parts."""
    rows = [(" ".join(f"w{i}x{k}" for k in range(400)),) for i in range(200)]
    docs = spark.createDataFrame(rows, "text string").coalesce(1)

    def sent(n_parts):
        pieces = jaccard_join.looked_up_shingles(docs, "text", 75, np.zeros(0, np.uint64), n_parts)
        return pieces.agg(F.sum(sum(F.octet_length(c) for c in pieces.columns if c != "part"))).first()[0]

    few = sent(1)
    assert few == sent(500) < 200 * 396 * 8 / 2 * 1.2


def test_a_large_family_opens_few_groups(spark, monkeypatch):
    """Made-up copies of one text with one word changed in each: all are connected through their family's first group."""
    monkeypatch.setattr(jaccard_join.links, "__defaults__", (2000,))
    opened = []
    look = jaccard_join._opened
    monkeypatch.setattr(jaccard_join, "_opened", lambda *a: opened.append(look(*a)) or opened[-1])
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[: i % 120], f"x{i}", *words[i % 120 + 1 :]])) for i in range(240)]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 240
    assert opened[0].count() < 240


def test_no_documents(odd_documents):
    assert jaccard_join.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 51), (51, 52), (52, 50), (70, 70), (90, 80), (90, 80), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 50: 50, 51: 50, 52: 50, 80: 80, 90: 80}


def test_fingerprints_estimate_jaccard(odd_documents):
    texts = [r["text"] for r in odd_documents.orderBy("doc_id").collect()]
    packed, some = fingerprints.packed_signatures(pa.array(texts, pa.string()))
    pairs = np.array([(i, j) for i, j in combinations(range(len(texts)), 2)])
    near = fingerprints.estimate(packed[pairs[:, 0]], some[pairs[:, 0]], packed[pairs[:, 1]], some[pairs[:, 1]])
    sets = [shingle_set(t) for t in texts]
    exact = np.array([len(sets[i] & sets[j]) / len(sets[i] | sets[j]) if sets[i] | sets[j] else 1.0 for i, j in pairs])
    assert np.abs(near - exact).max() < 0.15 and np.abs(near - exact).mean() < 0.01


def test_fingerprint_columns(odd_documents):
    rows = odd_documents.withColumn("f", fingerprints.fingerprint("text")).withColumn("same", fingerprints.likeness("f", "f")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r["text"], r["f"]) == r["f"] and r["same"] == 1.0
    assert by_text[None] == by_text[""] == ""
    assert odd_documents.limit(0).select(F.length(fingerprints.fingerprint("text"))).count() == 0
