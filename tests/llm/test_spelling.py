import random
import re
from collections import Counter

import pytest

from kerbside.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute_force(texts, least_letters=7, times=10):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= least_letters)
    n = {w: c for w, c in found.items() if c > 1}
    rows = {}
    for w in n:
        others = sorted((-n[o], o) for o in n if near(w, o))
        form = others[0][1] if others and -others[0][0] >= times * n[w] else None
        rows[w] = [form, n[w], len(others), n[form] if form else None]
    for w, row in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return {w: tuple(row) for w, row in rows.items()}


@pytest.fixture
def misspelt_texts():
    """Made-up words, rare ones with a letter left out, put in or replaced, between signs that end words."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mié", "nu", "re", "so", "ta", "ÿx", "Ö", "th"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(3, 7))) for _ in range(60)] + ["x" * 300, "ab" * 400, "aaaaaaa", "aaaaaaaa"]
    texts = [None, "", " ", "short", "Ābcdefghij Â  abcdefgŃabcdefg"]
    for _ in range(60):
        line = []
        for w in rng.choices(words, [2.0 ** -(i % 9) for i in range(len(words))], k=80):
            if rng.random() < 0.1:
                at, kind = rng.randrange(len(w)), rng.randrange(3)
                w = w[:at] + rng.choice("aeé") * (kind > 0) + w[at + (kind < 2) :]
            line.append(w.upper() if w.isascii() and rng.random() < 0.1 else w)
        texts.append(rng.choice([" ", "-", "’", "中", "1"]).join(line))
    return [*texts, *("z" * n + " " for n in (7, 7)), "z" * 8 + " " + "Z" * 8, *(" ".join(["z" * n] * times) for n, times in ((9, 30), (10, 400), (11, 4000)))]


@pytest.mark.parametrize("subtree_words", [20, 1 << 15])
def test_variants_equal_brute_force(spark, misspelt_texts, subtree_words):
    docs = spark.createDataFrame([(t, "extra") for t in misspelt_texts], "text string, word string")
    got = spelling.group_variants(spelling.word_counts(docs), subtree_words=subtree_words).collect()
    assert len({r["word"] for r in got}) == len(got)
    expected = brute_force(misspelt_texts)
    assert any(r[0] and expected[r[0]][0] for r in expected.values()), "no chain of forms in the test"
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"], r["root"]) for r in got} == expected


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
