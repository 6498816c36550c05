import random

import pytest


@pytest.fixture
def odd_documents(spark):
    """Documents with copies, near copies, shared passages and odd texts; all text is made up."""
    rng = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta") for b in ("", "ba", "de", "fi", "gor", "é")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(60), prose(120).split()
    texts = [None, "", " \n\t ", "one", "One two three", "one two three", "a b c d e", "A b c d e f", prose(5000)]
    texts += [prose(rng.randrange(20, 60)) + " " + passage for _ in range(15)]
    for _ in range(40):  # one family: each pair differs in a few words
        copy = list(base)
        for at in rng.sample(range(len(copy)), rng.randrange(0, 5)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [texts[-1]] * 5 + [passage] * 3 + [prose(80) for _ in range(20)]
    rows = [(i * 3, t, "en", f"extra {i}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, shard string, tokens int")
