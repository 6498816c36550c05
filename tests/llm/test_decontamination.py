import re

import numpy as np

from kerbside.llm import decontamination
from kerbside.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        other = words_of(passage)
        for start in range(max(len(other) - 9, 1) if other else 0):
            phrase = other[start : start + 10]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def benchmark(spark, docs):
    passages = [r["text"] for r in docs.orderBy("doc_id").collect() if r["text"] and len(r["text"]) > 300]
    items = [(1, " ".join(passages[0].split()[40:60]).upper()), (2, "one, TWO"), (3, None), (4, ""), (5, passages[3]), (None, "a b c d e f"), (5, "kaba"), (12, "absent words here")]
    return items, spark.createDataFrame(items, "item_id long, text string")


def test_spans_equal_brute_force_in_any_number_of_blocks(spark, odd_documents):
    items, table = benchmark(spark, odd_documents)
    for block_bytes in (1 << 20, 200):
        for row in decontamination.benchmark_spans(odd_documents, table, block_bytes=block_bytes).collect():
            got = row["n_words"], sum(s["end"] - s["first"] for s in row["spans"]), row["items"]
            assert got == brute_force(row["text"], items), row["row"]["doc_id"]


def test_passages_are_cut_out_and_other_text_stays(spark):
    docs = spark.createDataFrame([(1, "Vor é: a b c d e f g h i j! After."), (2, "a b c"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    found = decontamination.benchmark_spans(docs, items)
    clean = found.select("row.doc_id", decontamination.without_spans("text", "spans").alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in clean} == {1: "Vor é: ! After.", 2: "a b c", 3: None}


def test_no_benchmark_and_no_documents(spark, odd_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination_report(odd_documents, none).where("contaminated").count() == 0
    assert decontamination.contamination_report(odd_documents.limit(0), none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 500)
    symbols[-1] = 0
    index = FMIndex(symbols)
    phrases = rng.integers(1, 5, (60, 3))
    low, high = index.search(phrases, np.full(60, 3))
    for phrase, a, b in zip(phrases, low, high, strict=True):
        want = [i for i in range(498) if (symbols[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want
