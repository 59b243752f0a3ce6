import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import near_duplicates
from tests.llm.samples import corpus


def plain_fingerprint(text, shingle=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {doc: doc for doc in prints}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {doc: find(doc) for doc in prints}


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rows = corpus(5, 120)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("x"))
    found = near_duplicates.near_duplicate_groups(frame).collect()
    prints = {doc: plain_fingerprint(text) for doc, text in rows}
    assert {r.doc_id: r["print"] % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 4)


def test_stored_documents(spark, small):
    found = near_duplicates.near_duplicate_documents(spark, small).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert all(len(r.fingerprint) == 16 for r in found)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert prints == {doc: plain_fingerprint(text) for doc, text in texts.items()}
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 4)


@pytest.mark.parametrize("max_group", [50_000, 40])
def test_planted_links_are_found_in_whole_and_dealt_out_groups(spark, max_group):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2**63, 300)] + [0]
    for base in list(prints):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        prints.append(base ^ sum(1 << int(b) for b in flips))
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    links = near_duplicates.fingerprint_links(frame, 4, max_group).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 4 for r in links)
    expected = plain_components(dict(enumerate(prints)), 4)
    number = {p: i for i, p in enumerate(prints)}
    root = {i: i for i in expected}
    for _ in range(20):
        for r in links:
            a, b = number[r.a % 2**64], number[r.b % 2**64]
            root[a] = root[b] = min(root[a], root[b])
    assert root == expected


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (9, "something else entirely stands here"), (4, None), (6, " ")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [3, 4, 9]
    empty = spark.createDataFrame([], "doc_id long, text string, component string")
    assert near_duplicates.without_near_duplicates(empty).collect() == []


def test_documents_without_id_and_texts_that_share_one_are_kept_apart(spark):
    texts = ["the quick brown fox jumps over the lazy dog", "something else entirely stands here", "a third text of its own", "and a fourth one"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=lambda r: texts.index(r.text)) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
