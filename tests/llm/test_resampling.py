import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import resampling
from tests.llm.samples import corpus

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(documents, target, buckets=10_000, longest=1, min_words=20, percent=10):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, text in documents for r in runs(text, longest)[1])
    t = Counter(bucket(r) for text in target for r in runs(text, longest)[1])
    n_s, n_t = s.total() + buckets, t.total() + buckets
    rows = {}
    for doc, text in documents:
        words, found = runs(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in map(bucket, found)]
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    able = sorted((-row[2], doc) for doc, row in rows.items() if row[4] >= min_words)
    for rank, (_, doc) in enumerate(able[: percent * len(able) // 100], start=1):
        rows[doc][3] = rank
    return {doc: tuple(row[:4]) for doc, row in rows.items()}


def test_table_tells_all_runs_apart_even_in_a_crowded_table(monkeypatch):
    words = [b"a", b"b", b"a", b"", b"c", b"b", b"a"] + [str(i % 50).encode() for i in range(300)]
    for digest in (resampling.xxhash.xxh64_intdigest, lambda w: len(w), lambda w: 7):  # the last two make keys collide
        monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", digest)
        table = resampling.InternTable(pa.array(words, pa.binary()), 1000)
        owner = {}
        assert all(owner.setdefault(slot, word) == word for slot, word in zip(table.occurrences.tolist(), words))
        assert len(owner) == len(set(words)) and all(table.count[slot] == words.count(word) for slot, word in owner.items())
        assert all(table.bucket[slot] == zlib.crc32(word) % 1000 for slot, word in owner.items())
        assert np.count_nonzero(table.count) == len(owner)


def test_scores_and_ranks_equal_a_plain_calculation(spark):
    documents, target = corpus(3, 150) + [(-5, "x1 Ÿ " * 100_000)], ["river stone LIGHT of the forest", None, "", "ämne map"]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"score": F.lit(1), "document": F.lit("x")})
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        found = resampling.ranked(resampling.importance_scores(frame.repartition(3), wanted, max_words=longest)).collect()
        rows = {r.doc_id: (r.importance.n_features, r.importance.weight, r.importance.score, r["rank"]) for r in found}
        assert rows == expected(documents, target, longest=longest)
    ranks = {doc: row[3] for doc, row in expected(documents, target).items()}
    drawn = resampling.resampled(frame, wanted)
    assert drawn.columns == frame.columns
    assert {r.doc_id: r.text for r in drawn.collect()} == {i: t for i, t in documents if ranks[i]}


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "one two three four five " * 5
    frame = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text), (7, None)] * 4, "doc_id long, text string")
    found = resampling.ranked(resampling.importance_scores(frame, frame), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 9)) and len(found) == 20
    assert resampling.ranked(resampling.importance_scores(frame.limit(0), frame)).collect() == []
    assert resampling.resampled(frame, frame.limit(0), min_words=99).collect() == []


def test_stored_documents(spark, small):
    documents = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resampled_documents(spark, small).collect()}
    assert found == expected(documents, target)
