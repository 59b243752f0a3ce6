import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import repeats
from tests.llm.samples import corpus


def brute_force(rows, window):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


@pytest.mark.parametrize("seed, window, rounds", [(1, 50, 5), (2, 50, 5), (3, 12, 3), (4, 2, 1)])
def test_same_words_go_as_by_comparing_all_windows(spark, seed, window, rounds):
    rows = corpus(seed)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"first": F.lit(1), "ranges": F.lit("x")})
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(frame, window, rounds).collect()}
    assert found == brute_force(rows, window)


def test_stored_documents(spark, small):
    found = {r.doc_id: r[1:] for r in repeats.documents_without_repeats(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force([tuple(r) for r in rows], repeats.WINDOW)
    assert found == {
        doc: (total, gone, hashlib.sha256(kept.encode()).hexdigest()) for doc, (total, gone, kept) in expected.items()
    }
    assert sum(gone for _, gone, _ in expected.values()) > 0


def test_no_documents_and_repeated_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = " ".join(map(str, range(80)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.without_repeats(twice).collect()) == [(1, 0), (1, 0), (2, 80)]


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    shared, clean, other = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    rows = [(1, shared), (2, f"{clean} {shared} {other}"), (2, f"{other} {clean}"), (2, "short"), (3, f"{shared} end")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in found) == [
        (1, 0, shared), (2, 0, f"{other} {clean}"), (2, 0, "short"), (2, 80, f"{clean} {other}"), (3, 80, "end"),
    ]
