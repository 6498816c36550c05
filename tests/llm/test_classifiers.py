import random

import pyarrow as pa
import pytest

from kerbside.llm import quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: a fifth holds an insult, another fifth repeats one word."""
    rng, rows = random.Random(5), []
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta") for b in ("ba", "de", "fi", "gor", "len")]
    for i in range(500):
        text = [rng.choice(words) for _ in range(40)]
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(["blockhead", "nitwit", "dimwit"])
        if i % 5 == 1:
            text = [text[0]] * 40
        rows.append((i, " ".join(text) + ".", int(i % 5 == 0), int(i % 5 != 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def test_held_out_insults_are_found_in_other_spellings(spark, labelled):
    model = toxicity.train(labelled.where("doc_id < 350").select("text", "toxic"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_documents(labelled, model).collect()}
    assert all((scored[i] >= 0.5) == (i % 5 == 0) for i in range(350, 500))
    spelled = ["kaba block-head lode", "kaba b l o c k h e a d lode", "kaba blockkhead lode", "kaba lode", "", None]
    odd = toxicity.score_documents(spark.createDataFrame(list(enumerate(spelled)), "doc_id long, text string"), model)
    assert [r["score"] >= 0.5 for r in odd.orderBy("doc_id").collect()] == [True, True, True, False, False, False]


def test_spelled_words_are_read_to_their_end_and_within_one_document():
    landmarks = toxicity.Landmarks.of(["blockhead"])
    nearest = lambda *texts: {int(d): round(float(f[0]), 2) for d, f in zip(*toxicity.sentence_features(pa.array(texts), landmarks), strict=True)}
    # made-up insults, spelled out
    assert nearest("kaba", "y o u a r e a c o m p l e t e b l o c k h e a d")[1] >= 0.5
    assert nearest("y o u", "b l o c k h e a d") == {1: 1.0}
    assert nearest("b l o c k", "h e a d") == nearest("b l o c k", "kaba")


def test_landmarks_are_kept_whole(spark):
    """Long made-up insults, some of them in letters of several bytes."""
    words = ["blockheadish", "дубоголовыйчел", "blockheadednesswords", "болван"]
    rows = [(f"{w} lode", 1) for w in words for _ in range(9)] + [("lode", 0)] * 99
    chosen = toxicity.choose_landmarks(spark.createDataFrame(rows, "text string, toxic int"))
    assert sorted(chosen) == ["blockheadish", "болван"]


def test_without_toxic_labels_nothing_is_toxic(labelled):
    model = toxicity.train(labelled.where("toxic = 0").select("text", "toxic"))
    assert toxicity.score_documents(labelled, model).where("score >= 0.5").count() == 0


def test_repeated_words_are_not_drawn(labelled):
    drawn = {r["doc_id"] for r in quality.good_documents(labelled.select("doc_id", "text"), labelled.where("doc_id < 300")).collect()}
    good = {i for i in range(500) if i % 5 != 1}
    assert len(drawn) == 400 and len(drawn & good) >= 396


def test_sample_sizes(labelled):
    docs, target = labelled.select("doc_id", "text"), labelled.where("quality = 1").select("text")
    assert [quality.importance_sample(d, target, k).count() for d, k in ((docs, 0), (docs, 7), (docs, 500), (docs.limit(0), 5))] == [0, 7, 500, 0]
