"""Benchmark decontamination: find and remove test items that leaked into training text.

The word n-grams of all benchmark items form a hash set that every executor
receives.  Each document is scanned once: windows whose hash is in the set are
compared word by word, so a hit is always a true occurrence.  A benchmark of
more than ``MAX_BROADCAST_WORDS`` words is taken in parts of about that size, one
scan for each, so the broadcast keeps its bound; only an item is never divided.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import slices, split_words, translated
from fleetlens.sources.trace import read_table

WINDOW = 10
# A word starts one window at most, which takes about 150 bytes in a task and three times that while it is built.
MAX_BROADCAST_WORDS = 1_000_000

# Letters A-Z become a-z; ASCII characters other than letters and digits separate words.
_NORMALISED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HITS = "array<struct<first:int,last:int,start:int,end:int>>"
_FOUND = f"struct<n_words:bigint,hits:{_HITS},items:array<string>>"


def normalised_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lower-cased words of letters, digits and non-ASCII characters, with bounds."""
    return split_words(translated(texts, _NORMALISED))


class WindowSet:
    """The distinct word windows of some benchmark items, by window length."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        bounds, words = normalised_words(pa.array([text for _, text in items], pa.string()))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        ids = coded.indices.to_numpy()
        owners: dict[int, dict[bytes, set[str]]] = {}
        for (item, _), a, b in zip(items, bounds[:-1].tolist(), bounds[1:].tolist()):
            length = min(window, b - a)
            for i in range(a, b - length + 1) if length else ():
                owners.setdefault(length, {}).setdefault(ids[i : i + length].tobytes(), set()).add(item)
        self.lengths = [self._table(length, found) for length, found in sorted(owners.items())]

    @staticmethod
    def _table(length: int, found: dict[bytes, set[str]]):
        windows = np.frombuffer(b"".join(found), np.int32).reshape(-1, length)
        seed = 0
        while True:  # until no two windows share a hash
            factors = np.random.default_rng(seed).integers(1, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = ((windows.astype(np.uint64) + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            if len(np.unique(hashes)) == len(hashes):
                items = [sorted(x) for x in found.values()]
                return length, factors, hashes[order], windows[order], [items[i] for i in order]
            seed += 1

    def find(self, ids: np.ndarray, document: np.ndarray):
        """Yield (first word, length, items) arrays of every occurrence in a run
        of documents; ``ids`` are vocabulary positions, -1 for other words."""
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        for length, factors, hashes, windows, items in self.lengths:
            if len(ids) < length:
                continue
            at = np.flatnonzero(
                (known[length:] - known[:-length] == length) & (document[length - 1 :] == document[: len(ids) - length + 1])
            )
            value = np.zeros(len(at), np.uint64)
            for k in range(length):
                value += (ids[at + k].astype(np.uint64) + np.uint64(1)) * factors[k]
            place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            hit = hashes[place] == value
            at, place = at[hit], place[hit]
            same = (ids[at[:, None] + np.arange(length)] == windows[place]).all(axis=1)
            for i, p in zip(at[same].tolist(), place[same].tolist()):
                yield i, length, items[p]


def _word_places(text: str) -> tuple[list[int], list[int]]:
    """First character of each word, and the character after its last."""
    data = text.encode()
    is_word = np.frombuffer(data.translate(_NORMALISED), np.uint8) != 32
    edge = np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8))
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    return characters[np.flatnonzero(edge == 1)].tolist(), characters[np.flatnonzero(edge == -1)].tolist()


def _finder(spark: SparkSession, items: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(WindowSet(items, window))

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for part in slices(texts):
            bounds, words = normalised_words(part)
            ids = pc.index_in(words, value_set=shared.value.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(len(part)), np.diff(bounds))
            found: list[list[dict]] = [[] for _ in range(len(part))]
            # Lists of item names by identity: a window that recurs in a document adds its names once.
            names: list[dict[int, list[str]]] = [{} for _ in range(len(part))]
            places: dict[int, tuple[list[int], list[int]]] = {}
            for i, length, owners in shared.value.find(ids, document):
                own = int(document[i])
                if own not in places:
                    places[own] = _word_places(part[own].as_py())
                first = i - int(bounds[own])
                last, (starts, ends) = first + length, places[own]
                found[own].append({"first": first, "last": last, "start": starts[first], "end": ends[last - 1]})
                names[own][id(owners)] = owners
            counts.append(np.diff(bounds))
            hits += found
            items += [sorted(set().union(*own.values())) for own in names]
        span = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")])
        n_words = pa.array(np.concatenate([*counts, []]).astype(np.int64))
        return pa.StructArray.from_arrays(
            [n_words, pa.array(hits, pa.list_(span)), pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"]
        )

    return find


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Every occurrence of a benchmark window in each document.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns one row per document: ``document`` (its row as a struct, whatever
    its columns), ``n_words``, ``hits`` (first word, word after the last, the same
    in characters) and ``items`` (names of the items hit, each once).  An item
    shorter than a window is one window.  NULL and empty texts have no words and no hits; an item without an id takes part under the name
    ``null``; repeated items and documents are judged each by itself.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text").where(
        "text IS NOT NULL"
    )
    words = items.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    parts = max(1, math.ceil(words / max_broadcast_words))
    found = documents.select(F.struct("*").alias("document"))
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        find = _finder(spark, [tuple(row) for row in own.collect()], window)
        found = found.withColumn("found", find("document.text"))
        hits = F.col("found.hits") if part == 0 else F.array_union("hits", "found.hits")
        names = F.col("found.items") if part == 0 else F.array_union("items", "found.items")
        found = found.select("document", F.col("found.n_words").alias("n_words"), hits.alias("hits"), names.alias("items"))
        if part + 1 < parts:  # only one part's windows are in memory at a time
            found = stored(found, "benchmark-hits")
    return found


def covered_words(hits: str | Column = "hits") -> Column:
    """Number of words inside at least one hit."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    state = F.struct(F.lit(0).alias("last"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        spans,
        state,
        lambda s, h: F.struct(
            F.greatest(s["last"], h["last"]).alias("last"),
            (s["words"] + F.greatest(F.lit(0), h["last"] - F.greatest(s["last"], h["first"]))).alias("words"),
        ),
        lambda s: s["words"],
    )


def _without_hits(text: Column) -> Column:
    """``text`` without the words of all hits and what stands between them."""
    return F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end")))),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")),
        lambda s, h: F.struct(
            F.greatest(s["at"], h["end"]).alias("at"),
            F.concat(s["kept"], F.substring(text, s["at"] + 1, F.greatest(F.lit(0), h["start"] - s["at"]))).alias("kept"),
        ),
        lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))),
    )


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages.

    Hit spans are cut out of the text; a document with more than ``max_share``
    of its words in hits is dropped.  Columns stay as they are, except that
    ``n_chars``, where there is one, follows the new text.
    """
    found = benchmark_hits(documents, benchmark).where(covered_words() <= F.col("n_words") * max_share)
    text = F.when(F.size("hits") > 0, _without_hits(F.col("document.text"))).otherwise(
        F.col("document.text")
    )
    columns = []
    for field in documents.schema:
        column = F.col("document").getField(field.name)
        if field.name == "text":
            column = F.col("cleaned")
        elif field.name == "n_chars":
            column = F.when(F.size("hits") > 0, F.length("cleaned")).otherwise(column)
        columns.append(column.cast(field.dataType).alias(field.name))
    return found.select("document", "hits", text.alias("cleaned")).select(*columns)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and which
    items leaked (their number, and a digest of their sorted ids)."""
    found = benchmark_hits(
        read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark")
    )
    items = F.array_sort("items")
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        covered_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
