"""Draw the documents that look most like a target, by importance resampling.

A text is seen as its runs of words, each hashed into one of a fixed number of
buckets.  The gain of a bucket is the logarithm of its share in the target over its
share in the corpus; a document's weight is the mean gain of its runs.  Adding
seeded Gumbel noise and keeping the highest scores draws without replacement in
proportion to the weights.

Runs are interned for each slice of text in an open-addressed NumPy table: keys
are 64-bit hashes, equal keys are told apart by their bytes, and a collision moves
on to the next slot.  Each distinct run gets its bucket and count once; the
occurrences keep their slot and gather counts or gains through it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import LOWER, slices, split_words, translated
from fleetlens.operators.ranking import with_position
from fleetlens.sources.trace import read_table

BUCKETS = 10_000
MAX_WORDS = 1  # longest run of words that is a feature
MIN_WORDS = 20  # documents with fewer words are never drawn
PERCENT = 10
SEED = 2024

# Words are letters, digits and everything beyond ASCII; other bytes part them.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in LOWER)


class InternTable:
    """Distinct runs of words of one slice of text: ``occurrences`` holds the slot of
    each run, ``bucket`` and ``count`` those of each slot (0 where unused)."""

    def __init__(self, runs: pa.Array, buckets: int):
        size = 1 << max(4, (2 * len(runs)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, runs.to_pylist()), np.uint64, len(runs))
        owner = np.full(size, -1, np.int64)
        self.occurrences = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(runs))
        while len(waiting):
            at = self.occurrences[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]  # of several, one remains and the others compare with it
            held = owner[at]
            same = keys[held] == keys[waiting]
            same[same] = pc.equal(runs.take(pa.array(held[same])), runs.take(pa.array(waiting[same]))).to_numpy(zero_copy_only=False)
            waiting = waiting[~same]
            self.occurrences[waiting] = (self.occurrences[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(run) % buckets for run in runs.take(pa.array(owner[used])).to_pylist()]
        self.count = np.bincount(self.occurrences, minlength=size)


def _runs(texts: pa.Array, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, pa.Array]]]:
    """Words of each text, and for each length up to ``longest`` the runs of all
    texts with the number of the text that each is from."""
    bounds, words = split_words(translated(texts, WORD_BYTES))
    words = words.cast(pa.binary())
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = []
    for length in range(1, longest + 1):
        inside = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
        parts = [words.take(pa.array(inside + k)) for k in range(length)]
        found.append((text[inside], pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]))
    return np.diff(bounds), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> DataFrame:
    """``bucket`` and ``count``: how often runs of ``text`` fall into each bucket that has any."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, runs in _runs(part, max_words)[1]:
                    table = InternTable(runs, buckets)
                    total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    bound_batches(texts.sparkSession)
    return texts.select("text").mapInArrow(count, "bucket bigint, count bigint").groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> np.ndarray:
    """Gain of each bucket in thousandths: how much likelier ``target`` is to use it than ``documents``."""

    def counts(texts: DataFrame) -> list[int]:
        found = dict(map(tuple, bucket_counts(texts, buckets, max_words).collect()))  # at most one row per bucket
        return [found.get(b, 0) for b in range(buckets)]

    corpus, wanted = counts(documents), counts(target)
    s, t = sum(corpus) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, wanted)], np.int64)


def importance_weights(text: str, gains: np.ndarray, max_words: int = MAX_WORDS):
    """``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) of the column ``text``."""

    def weigh(texts: pa.Array) -> pa.Array:
        words, features, sums = [], [], []
        for part in slices(texts):
            n_words, found = _runs(part, max_words)
            count, total = np.zeros((2, len(part)), np.int64)
            for origin, runs in found:
                table = InternTable(runs, len(gains))
                gathered = np.concatenate([[0], np.cumsum(gains[table.bucket][table.occurrences])])
                ends = np.searchsorted(origin, np.arange(len(part) + 1))
                count += np.diff(ends)
                total += np.diff(gathered[ends])
            words.append(n_words)
            features.append(count)
            sums.append(total)
        words, features, sums = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (words, features, sums))
        return pa.StructArray.from_arrays(
            [pa.array(words), pa.array(features), pa.array(sums // np.maximum(features, 1))], ["n_words", "n_features", "weight"]
        )

    return F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(text)


def importance_scores(
    documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS, seed: int = SEED
) -> DataFrame:
    """``documents`` with ``importance``: ``n_words``, ``n_features``, ``weight`` and ``score``,
    the weight with noise that depends on ``doc_id`` and ``seed`` alone.

    ``target`` needs a ``text``.  NULL and empty texts have no features and weight 0.
    Rows that repeat a ``doc_id`` get the same noise.
    """
    gains = bucket_gains(documents, target, buckets, max_words)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = documents.select(F.struct("*").alias("document"), noise.alias("noise")).withColumn(
        "importance", importance_weights("document.text", gains, max_words)
    )
    score = (F.col("importance.weight") + F.col("noise")).alias("score")
    return weighed.select("document.*", F.struct("importance.*", score).alias("importance"))


def ranked(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``importance`` and ``rank`` of every row of :func:`importance_scores`.

    ``percent`` of the documents with ``min_words`` words or more are drawn, the
    highest scores first, ties by ``doc_id`` (NULL first); ``rank`` is NULL for the others.
    """
    long_enough = (F.col("importance.n_words") >= min_words).alias("eligible")
    rows = stored(scored.select("doc_id", "importance", long_enough), "importance")
    drawn = rows.where("eligible").count() * percent // 100
    placed = with_position(rows, [F.col("importance.score").desc(), F.col("doc_id").asc_nulls_first()], groups=["eligible"])
    rank = F.when(F.col("eligible") & (F.col("position") <= drawn), F.col("position"))
    return placed.select("doc_id", "importance", rank.alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The drawn rows of ``documents``, unchanged.

    Texts are not moved: each row is compared with the last score drawn.  Rows
    that repeat both the ``doc_id`` and the score of the last one are all kept."""
    scored = importance_scores(documents, target)
    last = ranked(scored, percent, min_words).where("rank IS NOT NULL").orderBy(F.col("rank").desc()).first()
    if last is None:
        return documents.limit(0)
    score, doc_id = F.col("importance.score"), F.col("doc_id")
    tied = doc_id.isNull() if last.doc_id is None else doc_id.isNull() | (doc_id <= last.doc_id)
    kept = (F.col("importance.n_words") >= min_words) & ((score > last.importance.score) | ((score == last.importance.score) & tied))
    return scored.where(kept).select(documents.columns)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weight, score and rank of every stored document, drawn to resemble the benchmark."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = importance_scores(documents, read_table(spark, tables, "benchmark").select("text"))
    return ranked(scored).select("doc_id", "importance.n_features", "importance.weight", "importance.score", "rank")
