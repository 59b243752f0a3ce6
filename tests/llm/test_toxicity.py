import random
import zlib

import pytest

from fleetlens.llm import toxicity

# Invented insults and texts.
INSULTS = "blorgface snivvelbrain mufftard".split()


def texts(rng, count):
    plain = "the quick river runs over green stones and you see how calm it is today".split()
    for doc in range(count):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 120))]
        toxic = int(rng.random() < 0.2)
        for _ in range(1 + len(words) // 30 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "!!"])
        yield doc, " ".join(words), toxic


def test_held_out_texts_are_told_apart(spark):
    rows = [*texts(random.Random(2), 900)]
    documents = spark.createDataFrame([(d, t, "x") for d, t, _ in rows] + [(9001, None, "x"), (9002, "", "x"), (9003, "?! " * 9, "x")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows] + [(1, None), (5, rows[5][2])], "doc_id long, toxic int")
    scored = toxicity.fit_toxicity(documents, labels).score(documents).select("document.doc_id", "score").collect()
    score = {r.doc_id: r.score for r in scored}
    assert len(score) == len(rows) + 3 and all(0 <= s <= 1 for s in score.values())
    held = [(score[d] >= 0.5, y) for d, _, y in rows if zlib.crc32(str(d).encode()) % 5 == 0]
    assert sum(guess == y for guess, y in held) / len(held) > 0.95 and sum(y for _, y in held) > 10
    assert max(score[d] for d in (9001, 9002, 9003)) < 0.5
    kept = toxicity.without_toxic(documents, labels)
    assert kept.columns == documents.columns and kept.count() == sum(s < 0.5 for s in score.values())


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None), (3, "c")], "doc_id long, text string")
    for labels, expected in (([], 0.0), ([(i, 1) for i in (1, 2, 3)], 1.0)):
        model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.score for r in model.score(documents).collect()} == {expected}


def test_stored_documents(spark, small):
    found = {r.doc_id: r for r in toxicity.toxicity_of_documents(spark, small).collect()}
    labels = [(r.doc_id, r.toxic) for r in spark.read.parquet(f"{small}/labels.parquet").collect()]
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d, r in found.items())
    pairs = [(found[a].score, found[b].score) for a, x in labels for b, y in labels if x == 1 and y == 0 and found[a].held_out and found[b].held_out]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) == pytest.approx(1, abs=0.25)
