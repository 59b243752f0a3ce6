import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixing
from tests.llm.samples import corpus


def test_targets_share_by_weight_and_stop_at_the_cap():
    assert mixing.targets([100, 100], [3, 1]) == [150, 50]
    assert mixing.targets([10, 100, 190], [5, 2, 1]) == [30, 180, 90]
    assert mixing.targets([10, 20, 270], [5, 4, 1]) == [30, 60, 210]
    assert mixing.targets([0, 8], [5, 1]) == [0, 8]


def test_draws_add_up_and_permutations_are_complete():
    befores, draws = zip(*(mixing.shard_draw([700, 0, 41], shard, 100) for shard in range(8)))
    assert [int(d.sum()) for d in draws] == [100] * 7 + [41] and np.sum(draws, axis=0).tolist() == [700, 0, 41]
    assert all((before == np.sum(draws[:shard], axis=0)).all() for shard, before in enumerate(befores))
    for size in (1, 2, 5, 64, 1000):
        images = [mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key, np.uint64)) for key in (1, 2)]
        assert all(sorted(i) == list(range(size)) for i in images)
        assert size < 50 or (images[0] != images[1]).mean() > 0.5


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(doc, text, [None, "b", "a"][min(2, doc % 10 // 3)], 0) for doc, text in corpus(11, 200)]
    rows += [(77777, "twice the same", "a", 0)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").withColumn("size", F.lit("x"))


def test_mixed_rows_hold_words_near_target(spark, documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.schema.names == documents.schema.names
    words = {}
    for row in documents.collect():
        words.setdefault((row.doc_id, row.source), Counter()).update(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
    taken = {}
    rows = mixed.collect()
    for row in rows:
        taken.setdefault((row.doc_id, row.source), Counter()).update(re.findall(r"[^\x20\x09-\x0D]+", row.text))
        assert row.n_chars == len(row.text)
    for key, counts in taken.items():
        assert all(n <= 3 * words[key][word] for word, n in counts.items())
    sources = ["a", "b", None]
    sizes = [sum(c.total() for (_, s), c in words.items() if s == source) for source in sources]
    for source, target in zip(sources, mixing.targets(sizes, [5, 2, 1])):
        got = sum(c.total() for (_, s), c in taken.items() if s == source)
        assert abs(got - target) <= mixing.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_documents(documents.repartition(3)).collect()))


def test_blocks_are_packed_by_shard_as_drawn(spark, documents):
    mix = mixing.Mixture(documents, shard_blocks=50)
    rows = mix.packed().collect()
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) > 2 and all(sizes[shard] == 50 for shard in range(len(sizes) - 1))
    short = {(r.number, r.text) for r in rows if len(split(r.text)) != mixing.BLOCK_WORDS}
    assert len(short) <= 3 and all(sum(p.words for p in r.parts) == len(split(r.text)) for r in rows)
    blocks = mixing.mixed_blocks(documents).collect()
    words = Counter(word for r in blocks for word in split(r.text))
    assert words == Counter(word for r in mixing.mixed_documents(documents).collect() for word in split(r.text))
    assert {r.source for r in blocks} == {"a", "b", None}


def test_small_buckets_hold_every_word_once_a_pass(spark, documents):
    mix = mixing.Mixture(documents, weights=(1.0,), bucket_words=500)
    assert mix.buckets.count() > 10
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = {}
    for row in documents.collect():
        words.setdefault(row.source, Counter()).update(split(row.text or ""))
    names = {r.number: r.source for r in mix.sources.collect()}
    first, blocks = {}, Counter()
    for row in mix.packed().collect():
        blocks[row.number, row.turn] += 1
        if row.turn == 0:
            first.setdefault(names[row.number], Counter()).update(split(row.text))
    whole = [number for number, n in enumerate(mix.blocks) if blocks[number, 0] == n]
    assert whole and all(first[names[number]] == words[names[number]] for number in whole)


def test_stored_documents(spark, small):
    rows = mixing.mixture_report(spark, small).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: r["size"] for r in rows} == {
        doc: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for doc, r in texts.items()
    }
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[texts[r.doc_id].source] += r.taken
        target[texts[r.doc_id].source] = r.target
    assert all(abs(taken[s] - t) <= mixing.BLOCK_WORDS for s, t in target.items())


def test_nothing_to_mix(spark, documents):
    assert mixing.mixed_documents(documents.limit(0)).collect() == []
    assert mixing.mixed_documents(documents.where("doc_id < 3")).collect() == []
